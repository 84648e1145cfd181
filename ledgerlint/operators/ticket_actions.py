"""Actions for tickets that have none, taken from the most similar ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each round looks for sources at least this similar, for the tickets that earlier rounds did not settle.
FLOORS = (0.6, 0.3, 0.0)


def _words() -> Column:
    """The distinct runs of letters and digits in a ticket's texts, lower-cased."""
    text = F.concat_ws(" ", "issue_summary", "reported_symptom")
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _rare_first(texts: DataFrame) -> DataFrame:
    """Order the ``words`` of each text from the rarest to the most common one; texts without words are left out."""
    words = texts.select("words", F.explode("words").alias("word"))
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"])
    return words.join(held, "word").groupBy("words").agg(ordered.alias("ordered"))


def _index(texts: DataFrame, floor: float) -> DataFrame:
    """One row per text and each of its rarest words; texts at least ``floor`` similar have one of these in common."""
    size = F.size("ordered")
    # Similar texts share at least floor * size words, so at least one is outside any floor * size - 1 of them.
    needed = F.greatest(F.lit(1), F.ceil(size * floor - 1e-9)).cast("int")
    return texts.select("*", F.explode(F.slice("ordered", F.lit(1), size - needed + 1)).alias("word"))


def suggest_ticket_actions(tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """The action given to the most similar ticket, for each ticket without one.

    Similarity is the share of common words among all words of the two
    tickets; ties go to the latest ticket, then to the smallest id.  Tickets
    with the same words are compared once.  Rare words are looked up first, so
    common ones only matter to tickets that resemble nothing closely.  All
    three result columns are null when no ticket with an action shares a word.
    """
    given = (
        actions.where(F.col("recommended_action").isNotNull()).groupBy("ticket_id")
        .agg(F.max_by("recommended_action", F.struct("updated_at", "recommended_action")).alias("suggested_action"))
    )
    worded = tickets.select("ticket_id", "created_date", _words().alias("words"))
    age = -F.unix_date("created_date")
    sources = worded.join(given, "ticket_id").groupBy("words").agg(
        F.min(F.struct(age.alias("age"), F.col("ticket_id").alias("source_ticket_id"), "suggested_action")).alias("source")
    )
    open_tickets = worded.join(given, "ticket_id", "left_anti").select("ticket_id", "words")
    texts = open_tickets.select("words", F.lit(None).cast(sources.schema["source"].dataType).alias("source"), F.lit(True).alias("asks"))
    texts = texts.distinct().unionByName(sources.withColumn("asks", F.lit(False)))
    ordered = texts.join(_rare_first(texts.select("words").distinct()), "words").checkpoint()

    left, having = ordered.where("asks").select("words", "ordered"), ordered.where("NOT asks")
    found = None
    for floor in FLOORS:
        one = _index(left, floor)
        other = _index(having.select("source", "ordered", F.col("words").alias("source_words")), floor).drop("ordered")
        common = F.size(F.array_intersect("words", "source_words"))
        similarity = common / (F.size("words") + F.size("source_words") - common)
        best = (
            one.join(other, "word").select("words", "source", similarity.alias("similarity")).where(F.col("similarity") >= floor)
            .groupBy("words").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "source")).alias("best")).checkpoint()
        )
        found = best if found is None else found.unionByName(best)
        left = left.join(best, "words", "left_anti")
    return open_tickets.join(found, "words", "left").select(
        "ticket_id", "best.source.source_ticket_id", (-F.col("best.far")).alias("similarity"), "best.source.suggested_action"
    )


SUGGEST_TICKET_ACTIONS_SQL = r"""
WITH worded AS (
  SELECT t.ticket_id, created_date, a.recommended_action AS action,
    list_distinct(list_transform(regexp_extract_all(issue_summary || ' ' || reported_symptom, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM support_tickets t LEFT JOIN ticket_actions a ON a.ticket_id = t.ticket_id AND recommended_action IS NOT NULL
), pairs AS (
  SELECT q.ticket_id, s.ticket_id AS source, s.created_date, s.action, len(list_intersect(q.words, s.words)) AS common,
    common::DOUBLE / (len(q.words) + len(s.words) - common) AS similarity
  FROM worded q JOIN worded s ON q.action IS NULL AND s.action IS NOT NULL AND list_has_any(q.words, s.words)
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY similarity DESC, created_date DESC, source) = 1
)
SELECT w.ticket_id, source, similarity, best.action FROM worded w LEFT JOIN best USING (ticket_id) WHERE w.action IS NULL
"""
