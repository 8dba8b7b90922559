"""Reports on chosen servers equal those rows of the fleet's, and read nothing else."""

from snapstats.plans import load, statements
from snapstats.sources.tables import Tables
from tests.helpers import assert_same_rows, data_root


def test_reports_of_chosen_servers(spark, capsys):
    root = data_root("sf0.01")
    names = sorted(r["server"] for r in Tables(spark, root).snaps.select("server").distinct().collect())
    for report in (load.activity_by_class, load.activity_by_class_corrected, statements.top_sql):
        fleet = report(spark, root)
        for chosen in (names[0], names[:2]):
            wanted = [chosen] if isinstance(chosen, str) else chosen
            got = report(spark, root, servers=chosen)
            assert_same_rows(got.collect(), fleet.filter(fleet.server.isin(wanted)).collect(), report.__name__)
    load.activity_by_class(spark, root, servers=names[0]).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert sum(f"EqualTo(server,{names[0]})" in line for line in scans) == 4
    assert len(scans) == 5  # the event names belong to no server
