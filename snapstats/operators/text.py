"""Statement text: pieces joined to snapshot dates, full texts and text search.

Texts are stored in numbered pieces; a full text is the concatenation of one
statement's pieces in ``piece`` order, every character kept.  Each group holds a
single statement, so its size is bounded by the length of that statement.
"""

from pyspark.sql import functions as F

PIECE_KEY = ["server", "sql_id", "piece"]


def sql_text_view(sql_text_pieces, snaps, corrected=False):
    """Pieces with the date of the last snapshot that saw the statement.

    As the source joins them, the snapshot is matched on ``(server, snap_id)``
    only, so a piece repeats once per instance having that id.  With
    ``corrected=True`` snapshots are first reduced to one row per
    ``(server, snap_id)`` (latest time) and the full time is kept.
    """
    pieces = sql_text_pieces.distinct()
    s = snaps.select("server", "dbid", "instance_number", "snap_id", "snap_time").distinct()
    if corrected:
        s = s.groupBy("server", "snap_id").agg(F.max("snap_time").alias("last_snap_time"))
    else:
        s = s.select("server", "snap_id", F.to_date("snap_time").alias("last_snap_time"))
    s = s.withColumnRenamed("snap_id", "last_snap_id")
    return pieces.join(s, ["server", "last_snap_id"]).select(
        "server", "sql_id", "piece", "sql_text", "last_snap_time")


def statement_text(view, sql_id):
    """Pieces of one statement with their snapshot date, for the drill-down."""
    return view.filter(F.col("sql_id") == F.lit(sql_id)).select(
        "server", F.col("last_snap_time").alias("time"), "piece", "sql_text")


def _ordered_concat(df, keys):
    return df.groupBy(*keys).agg(
        F.expr("listagg(sql_text, '') WITHIN GROUP (ORDER BY piece)").alias("sql_text"))


def assemble_text(view):
    """Full text per (server, sql_id, snapshot date) from distinct pieces in order."""
    keys = ["server", "sql_id", "last_snap_time"]
    pieces = view.select(*keys, "piece", "sql_text").distinct()
    return _ordered_concat(pieces, keys).select(
        *keys, "sql_text", F.char_length("sql_text").cast("int").alias("length"))


def full_texts(sql_text_pieces):
    """Full text per (server, sql_id), one piece per number."""
    pieces = sql_text_pieces.select(*PIECE_KEY, "sql_text").dropDuplicates(PIECE_KEY)
    return _ordered_concat(pieces, ["server", "sql_id"])


def sql_text_search(sql_text_pieces, term):
    """Statements whose full text contains ``term``, ignoring case.

    ``matches`` counts non-overlapping occurrences scanning left to right, also
    across piece boundaries.
    """
    if not term:
        raise ValueError("term must be a non-empty string")
    text = F.lower(F.col("sql_text"))
    needle = F.lower(F.lit(term))
    removed = F.char_length(text) - F.char_length(F.replace(text, needle, F.lit("")))
    matches = (removed / F.char_length(needle)).cast("int")
    return (full_texts(sql_text_pieces)
            .select("server", "sql_id", matches.alias("matches"))
            .filter(F.col("matches") > 0))
