"""Export quality jobs."""

from snapstats.operators import quality
from snapstats.plans.common import tables


def export_quality_report(spark, root):
    """Rows, exact repeats and orphan rows per export and server."""
    t = tables(spark, root)
    return quality.export_quality_report({name: t[name] for name in quality.SNAPSHOT_KEYED})
