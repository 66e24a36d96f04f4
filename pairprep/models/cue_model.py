"""A retrieval model that returns the most representative answer for a question's top keyword (cue).

The model is a ``(cue, strength, answer)`` table, trained and applied with joins and aggregations,
so neither the corpus nor the model has to fit on one machine. It is a cheap, trained baseline that
a fine-tuned network should outperform.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions.text import lowercase
from pairprep.operators.joins import salted_join
from pairprep.storage import materialize

MAX_ANSWER_WORDS = 150

# Fallback cue added to every question. It ranks lowest, so it applies only if no other cue matches.
_NO_CUE = ""


def _words(column: str) -> Column:
    words = F.regexp_extract_all(
        lowercase(F.col(column)), F.lit(r"\p{javaLetterOrDigit}+"), 0
    )
    return F.array_distinct(words)


def _cue_strengths(df: DataFrame) -> DataFrame:
    """Score words by how much appearing in a question raises their probability in its answer."""
    unpivoted = df.withColumn("both", F.array_intersect("said", "asked")).unpivot(
        [], ["asked", "said", "both"], "place", "words"
    )
    counts = (
        unpivoted.select("place", F.explode("words").alias("cue"))
        .groupBy("cue")
        .agg(
            *(
                F.expr(f"count_if(place = '{p}')").alias(p)
                for p in ("asked", "said", "both")
            )
        )
    )
    strength = F.expr(f"both / (asked + 2) - said / {max(df.count(), 1)}").alias(
        "strength"
    )
    return (
        counts.where("both > 1").select("cue", strength, "asked").where("strength > 0")
    )


def _strongest_cues(
    df: DataFrame,
    key: Sequence[str],
    cues: DataFrame,
    cue_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``(*key, strength, cue)`` for the strongest cue among each row's ``asked`` words."""
    words = df.select(*key, F.explode("asked").alias("cue"))
    strengths = cues.select("cue", "strength")
    matched = salted_join(words, strengths, "cue", key, "inner", key_counts=cue_counts)
    fallback = df.select(
        *key, F.lit(_NO_CUE).alias("cue"), F.lit(0.0).alias("strength")
    )
    strongest = F.max(F.struct("strength", "cue")).alias("strongest")
    return (
        matched.unionByName(fallback)
        .groupBy(*key)
        .agg(strongest)
        .select(*key, "strongest.*")
    )


def _answer_overlaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum each answer's word overlap with all other answers for the same cue, as ``shared``."""
    words = df.select(*key, "cue", F.explode("said").alias("word"))
    words = words.select(*key, F.concat_ws(" ", "cue", "word").alias("cued_word"))
    counts = materialize(words.groupBy("cued_word").count(), "cued-words")
    joined = salted_join(words, counts, "cued_word", key, "inner", key_counts=counts)
    return joined.groupBy(*key).agg(F.sum(F.col("count") - 1).alias("shared"))


def train(corpus: DataFrame, key: Sequence[str] = ("origin", "row_id")) -> DataFrame:
    """Train the model on a cleaned corpus whose rows are uniquely identified by ``key``."""
    input_words = _words("input").alias("asked")
    output_words = _words("output").alias("said")
    answer = F.substring_index("output", " ", MAX_ANSWER_WORDS).alias("answer")
    tokenized = materialize(
        corpus.select(*key, input_words, output_words, answer), "corpus-words"
    )
    cues = materialize(_cue_strengths(tokenized), "cues")
    strongest = _strongest_cues(tokenized, key, cues, cues.select("cue", "asked"))
    corpus_cues = materialize(tokenized.join(strongest, list(key)), "corpus-cues")
    totals = corpus_cues.groupBy("cue").agg(
        F.count("*").alias("answers"), F.sum(F.size("said")).alias("words")
    )
    candidates = salted_join(
        corpus_cues.join(_answer_overlaps(corpus_cues, key), list(key), "left"),
        totals,
        "cue",
        key,
    )

    # Score each answer by its expected overlap with another answer for the same cue.
    score = F.expr("nvl(shared, 0) / (size(said) * answers + words + 1)")
    return (
        candidates.select(
            "cue", "strength", F.struct(score, "answer").alias("candidate")
        )
        .groupBy("cue", "strength")
        .agg(F.max("candidate")["answer"].alias("answer"))
    )


def predict(model: DataFrame, questions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``prediction`` based only on ``input``; it is empty if the model has no answer."""
    words = materialize(
        questions.select(*key, _words("input").alias("asked")), "question-words"
    )
    cues = materialize(_strongest_cues(words, key, model), "question-cues")
    answers = salted_join(cues, model.select("cue", "answer"), "cue", key)
    predictions = answers.select(
        *key, F.coalesce("answer", F.lit("")).alias("prediction")
    )
    return questions.join(predictions, list(key))
