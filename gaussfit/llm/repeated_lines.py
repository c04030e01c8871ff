"""Lines that many documents repeat: banners, menus, notices, copied passages.

Every text is cut at line ends.  A line counts by its key: blanks at both ends
go and A-Z is lower-cased.  Keys are hashed (128 bits) and the distinct
documents of each hash counted; where there are enough of them, only the
document with the smallest id keeps its lines.  What is left of each text is put
together again by position.

Only hashes and positions are shuffled to count and match lines.  A text moves
once, to meet the places of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus
from gaussfit.llm.licences import lower_ascii
from gaussfit.workspace import written

#: Shorter keys are left alone: closing brackets, list marks, single words.
MIN_CHARS = 10
#: Documents that must share a line before it is dropped.
MIN_DOCUMENTS = 2
#: A key with more than this share of all lines is matched without a shuffle; there are fewer than 1 / share of them.
COMMON_SHARE = 0.001

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return lower_ascii(F.btrim(line, F.lit(_BLANKS)))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, place, key`` for every line that is long enough."""
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "place", F.unhex(F.md5("line")).alias("key"))


def _dropped(lines: DataFrame, min_documents: int) -> DataFrame:
    """``doc_id, version, dropped``: the places, in order, of the lines that a document loses."""
    shared = written(
        lines.groupBy("key", "doc_id").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
            F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("documents"), F.sum("n").alias("n"))
        .where(F.col("documents") >= min_documents), "shared-lines")
    often = F.col("n") > COMMON_SHARE * lines.count()
    near = lines.join(F.broadcast(shared.where(often).select("key", "keeper")), "key", "left")
    rest = near.where("keeper IS NULL").drop("keeper").join(shared.where(~often).select("key", "keeper"), "key")
    return near.where("keeper IS NOT NULL").unionByName(rest).where("doc_id != keeper").groupBy(
        "doc_id", "version").agg(F.array_sort(F.collect_set("place")).alias("dropped"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without lines that other documents have as well.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents stays only in the document with the smallest
    ``doc_id``, there as often as it occurs.  All columns stay, ``text`` with its
    remaining lines joined by line ends; ``n_lines`` (before dropping) and
    ``n_dropped`` are added and replace columns of these names.  A null text
    becomes an empty one, which is one empty line.  Rows that repeat an id count
    as one document.  A row without an id is not counted and keeps all its lines.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    lines = written(_lines(docs, min_chars), "lines")
    dropped = _dropped(lines, min_documents).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("dropped").alias("_dropped"))
    met = docs.join(dropped, (docs["doc_id"] == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    cut = met.withColumns({"_lines": F.split("text", "\n"), "_dropped": F.coalesce("_dropped", F.array().cast("array<int>"))})
    cut = cut.withColumns({"n_lines": F.size("_lines").cast("long"), "n_dropped": F.size("_dropped").cast("long")})
    # what lies between one dropped line and the next
    between = F.expr("zip_with(concat(array(-1), _dropped), concat(_dropped, array(size(_lines))),"
                     " (a, b) -> slice(_lines, a + 2, b - a - 1))")
    text = F.when(F.size("_dropped") == 0, F.col("text")).otherwise(F.array_join(F.flatten(between), "\n"))
    return cut.withColumn("text", text).select(*docs.columns, "n_lines", "n_dropped")


def documents_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them go, and the SHA-256 of what is left."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What ``documents_repeated_lines`` returns, over the table ``documents``.
DOCUMENTS_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS place, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT k.doc_id, count(*) AS n_lines, count(s.keeper) FILTER (s.keeper != k.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (s.keeper IS NULL OR s.keeper = k.doc_id), '')) AS kept_sha256
FROM keyed k LEFT JOIN shared s ON k.key = s.key
GROUP BY k.doc_id
"""
