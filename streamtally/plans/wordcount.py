"""Word-count jobs over line feeds and landed files, in table form.

Each function takes ``(spark, tables_dir)`` and returns the job's result as a
DataFrame computed from the archive tables.  Batches are numbered from the
arrival instant of each line, which makes the per-batch results reproducible
and identical to what the streaming jobs in ``streamtally.streaming.jobs``
write batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import arrow_line, tuple_line
from streamtally.functions.timeline import MICROS, slot_start
from streamtally.operators.counts import cumulative_snapshots, explode_tokens, top_n_per_group, word_counts
from streamtally.operators.ordering import global_rank
from streamtally.operators.sketches import distinct_estimate, heavy_hitters
from streamtally.operators.windows import windowed_counts
from streamtally.plans import settings as S
from streamtally.sources.feeds import lines_of_files, new_files, socket_lines, with_batch_id
from streamtally.sources.tables import read_table
from streamtally.streaming.sinks import read_text_batches


def _socket_batches(spark: SparkSession, tables_dir: str, interval_s: int) -> DataFrame:
    lines = socket_lines(read_table(spark, tables_dir, "feed_lines"))
    return with_batch_id(lines, "arrival_ts", S.ARRIVAL_ORIGIN_US, interval_s)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word``: every line split on runs of ASCII whitespace."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return explode_tokens(lines, mode="whitespace", keep=["line_id"], with_pos=True)


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word``: every line split at each single space."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return explode_tokens(lines, mode="space", keep=["line_id"], with_pos=True)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of every whitespace token over all feeds."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return word_counts(explode_tokens(lines, mode="whitespace"))


def socket_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of every whitespace token over all socket lines."""
    lines = socket_lines(read_table(spark, tables_dir, "feed_lines"))
    return word_counts(explode_tokens(lines, mode="whitespace"))


def socket_batch_word_counts(spark: SparkSession, tables_dir: str, interval_s: int = S.SOCKET_BATCH_S, mode: str = "whitespace") -> DataFrame:
    """``batch_id, word, cnt``: counts within each socket batch, no state across batches."""
    lines = _socket_batches(spark, tables_dir, interval_s)
    return word_counts(explode_tokens(lines, mode=mode, keep=["batch_id"]), by=["batch_id"])


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt, rank``: the first ten counts of each 2 s batch by count, then word."""
    counts = socket_batch_word_counts(spark, tables_dir)
    top = top_n_per_group(counts, ["batch_id"], [F.col("cnt").desc(), F.col("word").asc()], S.PREVIEW_ROWS)
    return top.select("batch_id", "word", "cnt", F.col("rank").cast("int"))


def micro_batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, n_rows``: socket lines per 2 s batch."""
    lines = _socket_batches(spark, tables_dir, S.SOCKET_BATCH_S)
    return lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def complete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt``: after each 60 s batch, the running count of every word so far."""
    lines = _socket_batches(spark, tables_dir, S.SNAPSHOT_BATCH_S)
    per_batch = word_counts(explode_tokens(lines, mode="whitespace", keep=["batch_id"]), by=["batch_id"])
    emitting = lines.select("batch_id").distinct()
    # The last emitting batch bounds how far a word's last total is carried.
    last = emitting.agg(F.max("batch_id")).scalar()
    return cumulative_snapshots(per_batch, emitting, last)


def _arrival_windows(spark: SparkSession, tables_dir: str, length_s: int, slide_s: int, mode: str) -> DataFrame:
    lines = socket_lines(read_table(spark, tables_dir, "feed_lines"))
    toks = explode_tokens(lines, mode=mode, keep=["arrival_ts"])
    return windowed_counts(toks, "arrival_ts", length_s, slide_s, keys=["word"], origin_us=S.ARRIVAL_ORIGIN_US)


def arrival_window_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_end, word, cnt``: whitespace tokens that arrived in the 4 s before each 2 s tick."""
    length, slide = S.SHORT_WINDOW
    return _arrival_windows(spark, tables_dir, length, slide, "whitespace").select("window_end", "word", "cnt")


def arrival_window_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_end, word, cnt``: single-space tokens that arrived in the 20 s before each 10 s tick."""
    length, slide = S.LONG_WINDOW
    return _arrival_windows(spark, tables_dir, length, slide, "space").select("window_end", "word", "cnt")


def arrival_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``length_s, window_end, word, cnt`` for both arrival-window settings, whitespace tokens."""
    lines = socket_lines(read_table(spark, tables_dir, "feed_lines"))
    toks = explode_tokens(lines, mode="whitespace", keep=["arrival_ts"])
    parts = []
    for length, slide in (S.SHORT_WINDOW, S.LONG_WINDOW):
        w = windowed_counts(toks, "arrival_ts", length, slide, keys=["word"], origin_us=S.ARRIVAL_ORIGIN_US)
        parts.append(w.select(F.lit(length).cast("int").alias("length_s"), "window_end", "word", "cnt"))
    return parts[0].unionByName(parts[1])


def saved_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, line``: each 5 s batch's single-space counts rendered ``(word,count)``."""
    counts = socket_batch_word_counts(spark, tables_dir, S.SINK_BATCH_S, mode="space")
    return counts.select("batch_id", tuple_line("word", "cnt").alias("line"))


def delivered_row_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, line``: each 5 s batch's single-space counts rendered ``word====count``."""
    counts = socket_batch_word_counts(spark, tables_dir, S.SINK_BATCH_S, mode="space")
    return counts.select("batch_id", arrow_line("word", "cnt").alias("line"))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt, last_batch_id``: totals kept by merging each 5 s batch's counts once."""
    counts = socket_batch_word_counts(spark, tables_dir, S.SINK_BATCH_S)
    return counts.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.max("batch_id").alias("last_batch_id")
    )


def _new_wordcount_files(spark: SparkSession, tables_dir: str, dirs: list[str] | None) -> DataFrame:
    return new_files(read_table(spark, tables_dir, "landed_files"), S.WATCH_START_US, dirs)


def text_dir_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, batch_id, value``: lines of files landing in the word-count directory."""
    files = _new_wordcount_files(spark, tables_dir, [S.WORDCOUNT_DIR])
    lines = lines_of_files(files, read_table(spark, tables_dir, "feed_lines"))
    lines = with_batch_id(lines, "modified_at", S.ARRIVAL_ORIGIN_US, S.SOCKET_BATCH_S)
    return lines.select("file_id", "line_no", "batch_id", "value")


def keyed_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, dir, file_name, line_no, value``: new lines of all watched directories."""
    files = _new_wordcount_files(spark, tables_dir, None)
    lines = lines_of_files(files, read_table(spark, tables_dir, "feed_lines"))
    return lines.select("file_id", "dir", "file_name", "line_no", "value")


def dir_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt``: whitespace counts per 2 s batch of newly landed files."""
    lines = text_dir_lines(spark, tables_dir)
    return word_counts(explode_tokens(lines, mode="whitespace", keep=["batch_id"]), by=["batch_id"])


def backlog_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, file_id, n_rows``: the backlog taken one file per batch in landing order."""
    landed = read_table(spark, tables_dir, "landed_files")
    files = landed.where(
        (F.col("dir") == S.WORDCOUNT_DIR) & ~(F.col("file_name").startswith(".") | F.col("file_name").startswith("_"))
    ).select("file_id", "modified_at")
    ranked = global_rank(files, ["modified_at", "file_id"], rank_col="batch_id")
    line_counts = read_table(spark, tables_dir, "feed_lines").where(F.col("file_id").isNotNull()).groupBy(
        "file_id"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return ranked.join(line_counts, on="file_id", how="left").select(
        "batch_id", "file_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, dir, file_name, landed, n_lines, n_missing``: landed files against the lines ingested from them.

    Finds files without lines, missing line positions and lines whose file never landed.
    Lines are summed up per position first, which spreads a very large file over many tasks.
    """
    lines = read_table(spark, tables_dir, "feed_lines").where(F.col("file_id").isNotNull())
    positions = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    ingested = positions.groupBy("file_id").agg(
        F.sum("copies").alias("n_lines"), (F.max("line_no") + 1 - F.count("line_no")).alias("n_missing"))
    files = read_table(spark, tables_dir, "landed_files").select("file_id", "dir", "file_name", F.lit(True).alias("landed"))
    return files.join(ingested, on="file_id", how="full_outer").select(
        "file_id", "dir", "file_name", *(F.coalesce(name, F.lit(default)).alias(name)
                                         for name, default in [("landed", False), ("n_lines", 0), ("n_missing", 0)]))


def hourly_saved_totals(spark: SparkSession, saved_dir: str) -> DataFrame:
    """``hour_start, word, cnt``: hourly totals of the ``(word,count)`` lines in saved 5 s batch directories."""
    saved = read_text_batches(spark, saved_dir)
    # The word may itself hold commas and parentheses: the count follows the last comma.
    pair = "(?s)^\\((.*),([0-9]+)\\)\\z"
    hour = F.floor(F.unix_micros(slot_start("batch_id", S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S)) / F.lit(3600 * MICROS))
    counts = saved.groupBy(hour.alias("hour"), F.regexp_extract("line", pair, 1).alias("word")).agg(
        F.sum(F.regexp_extract("line", pair, 2).cast("long")).alias("cnt"))
    return counts.select(F.timestamp_micros(F.col("hour") * (3600 * MICROS)).alias("hour_start"), "word", "cnt")


def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, n_words_est``: estimated distinct whitespace tokens per 60 s socket batch."""
    lines = _socket_batches(spark, tables_dir, S.SNAPSHOT_BATCH_S)
    return distinct_estimate(explode_tokens(lines, mode="whitespace", keep=["batch_id"]), ["batch_id"])


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt_est``: words making up at least 0.1% of all tokens, from bounded summaries."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return heavy_hitters(explode_tokens(lines, mode="whitespace"), S.HEAVY_HITTER_SUPPORT, S.HEAVY_HITTER_ERROR)


def feed_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, feed, n_lines, n_tokens, line_share``: each feed's share of every 60 s batch.

    Token counts are array sizes (no explode); the share divides by the batch
    total over a window per batch, which holds one row per feed.
    """
    from pyspark.sql import Window

    from streamtally.functions.text import whitespace_tokens

    lines = with_batch_id(read_table(spark, tables_dir, "feed_lines"), "arrival_ts", S.ARRIVAL_ORIGIN_US,
                          S.SNAPSHOT_BATCH_S)
    per_feed = lines.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size(whitespace_tokens("value"))).cast("long").alias("n_tokens")
    )
    batch_total = F.sum("n_lines").over(Window.partitionBy("batch_id"))
    return per_feed.select("batch_id", "feed", "n_lines", "n_tokens", (F.col("n_lines") / batch_total).alias("line_share"))
