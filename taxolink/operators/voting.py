"""Sum word-level chapter votes per title without exploding to one row per vote.

A frequent word votes for hundreds of chapters and appears in most titles. The vote lists of the
most frequent words are therefore broadcast, and only the remaining lists are joined to titles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    flatten,
    row_number,
    size,
    struct,
)

from taxolink.functions.blocks import split_rows_by_cost
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize, spread

# Maximum number of words, and of total vote entries, to broadcast.
_SHARED_WORDS, _SHARED_VOTES = 100_000, 2_000_000
# Task memory needed to aggregate one vote entry, measured in numeric values.
_VOTE_COST = 8


def _select_top_chapters(
    vote_lists: pa.Array, title_indices: np.ndarray, n_titles: int
) -> np.ndarray:
    """Return the chapter with the most votes per title, breaking ties by the smallest chapter."""
    votes = pa.Table.from_struct_array(pc.list_flatten(vote_lists))
    votes = votes.append_column(
        "voter", [title_indices[pc.list_parent_indices(vote_lists).to_numpy()]]
    )
    totals = votes.group_by(["voter", "chapter_row"], use_threads=False).aggregate(
        [("vote", "sum")]
    )
    rows, chapters, sums = (
        totals[name].to_numpy() for name in ("voter", "chapter_row", "vote_sum")
    )
    max_votes = np.zeros(n_titles, np.int64)
    top_chapters = np.full(n_titles, np.iinfo(np.int64).max)
    np.maximum.at(max_votes, rows, sums)
    is_max = sums == max_votes[rows]
    np.minimum.at(top_chapters, rows[is_max], chapters[is_max])
    return top_chapters


def _most_frequent_word_votes(words: DataFrame, vote_lists: DataFrame) -> DataFrame:
    """Select the words whose votes are broadcast, with a 0-based frequency rank (``number``)."""
    order = [desc("count"), "word"]
    # The unpartitioned window is safe because the limit bounds the row count.
    window = Window.orderBy(*order)
    return materialize(
        vote_lists.join(words.groupBy("word").count(), "word")
        .select("word", "count", size("ballot").alias("size"))
        .orderBy(*order)
        .limit(_SHARED_WORDS)
        .withColumn("number", row_number().over(window) - 1)
        .withColumn("filled", F.sum("size").over(window))
        .where(col("filled") <= _SHARED_VOTES)
        .select("word", "number")
    )


def predict_chapters_by_vote(words: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ``chapter_row`` with the most votes per ``title_id``, the smallest on a tie.

    ``votes`` has a positive integer ``vote`` per ``word`` and chapter. Titles without any votes
    are omitted.
    """
    vote_list = collect_list(struct("chapter_row", "vote")).alias("ballot")
    vote_lists = materialize(votes.groupBy("word").agg(vote_list))
    vote_lists = vote_lists.join(
        broadcast(_most_frequent_word_votes(words, vote_lists)), "word", "left"
    )
    frequent_votes = (
        vote_lists.where("number IS NOT NULL").toArrow().sort_by("number")["ballot"]
    )
    broadcast_votes = words.sparkSession.sparkContext.broadcast(
        frequent_votes.combine_chunks()
    )

    def predict_batch(word_ids: pa.Array, joined_votes: pa.Array) -> pa.Array:
        lookup = broadcast_votes.value.cast(joined_votes.type)
        top_chapters = []
        sizes = pc.list_value_length(lookup).take(pc.list_flatten(word_ids)).to_numpy()
        lookup_counts = np.bincount(
            pc.list_parent_indices(word_ids).to_numpy(), sizes, len(word_ids)
        )
        for rows in split_rows_by_cost(
            _VOTE_COST * (lookup_counts + pc.list_value_length(joined_votes).to_numpy())
        ):
            chunk_ids = word_ids.take(rows)
            chunk_votes = pa.concat_arrays(
                [lookup.take(pc.list_flatten(chunk_ids)), joined_votes.take(rows)]
            )
            title_indices = np.append(
                pc.list_parent_indices(chunk_ids).to_numpy(), np.arange(len(rows))
            )
            top_chapters.append(
                _select_top_chapters(chunk_votes, title_indices, len(rows))
            )
        return pa.array(np.concatenate(top_chapters))

    word_votes = vote_lists.selectExpr(
        "word", "number", "IF(number IS NULL, ballot, NULL) AS ballot"
    )
    titles = (
        split_join(words, word_votes, ["word"])
        .groupBy("title_id")
        .agg(collect_list("number"), flatten(collect_list("ballot")))
        .toDF("title_id", "numbers", "joined")
    )
    predicted_chapter = arrow_udf(predict_batch, "long")("numbers", "joined")
    return spread(titles, "title_id").select(
        "title_id", predicted_chapter.alias("chapter_row")
    )
