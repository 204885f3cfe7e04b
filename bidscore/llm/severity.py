"""Grade texts by how toxic they are, with a cumulative-link ordinal regression.

The model has one weight per word and one threshold per step of severity:
the chance that a text is at least of grade k is ``sigmoid(words + threshold_k)``,
where all steps share the word weights. The sum of these chances is the expected
grade. The weights are fitted as a single logistic regression on one row per
labelled text and step; an L1 penalty leaves only telling words with a weight,
so long harmless texts don't add up to a high grade.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscore.storage import Stages, materialize

MAX_LABELLED = 20_000
MAX_WORDS = 1 << 16
#: Tasks that share the sample in the fit. In every pass each task makes a gradient as long as the vocabulary.
FIT_TASKS = 4
GRADES = 3
#: Expected grade from which a text is taken for toxic.
TOXIC_FROM = 0.5

LETTERS = regex.compile(r"\p{L}+")


def distinct_words(text: str) -> set[str]:
    return set(LETTERS.findall(text.lower()))


def word_list(text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: sorted(distinct_words(t))), "array<string>")(text)


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def expected(self, text: str) -> float:
        """The expected grade, from 0 to the number of thresholds."""
        score = math.fsum(self.weights[word] for word in self.weights.keys() & distinct_words(text))
        return sum(1 / (1 + math.exp(-min(max(score + t, -700.0), 700.0))) for t in self.thresholds)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn.limit(limit)), "doc_id").select("text", "toxic")


def with_grades(sample: DataFrame, grades: int = GRADES) -> DataFrame:
    """(words, grade) from labels that only say whether a text is toxic.

    A harmless text has grade 0. A toxic one has grade 1 and one more for every
    two further telling words, those at least ten times as frequent among the
    toxic texts as among the others and found in 2 % of them.
    """
    rows = materialize(sample.select(word_list(F.col("text")).alias("words"), (F.col("toxic") > 0).alias("toxic")))
    toxic, harmless = (F.count(F.when(flag, 1)) for flag in (F.col("toxic"), ~F.col("toxic")))
    all_toxic, all_harmless = rows.agg(toxic, harmless).first()
    by_word = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        toxic.alias("toxic"), harmless.alias("harmless"))
    telling = by_word.where((F.col("toxic") >= 0.02 * all_toxic) & (F.col("toxic") > 1)
                            & (F.col("toxic") * max(all_harmless, 1) >= 10 * F.col("harmless") * all_toxic))
    words = [row.word for row in telling.orderBy(F.desc("toxic"), "word").limit(1000).collect()]
    found = F.size(F.array_intersect("words", F.array(*map(F.lit, words)).cast("array<string>")))
    grade = F.least(F.lit(grades), 1 + F.greatest(found - 1, F.lit(0)) / 2)
    return rows.select("words", F.when(F.col("toxic"), grade.cast("int")).otherwise(0).alias("grade"))


def fit_severity(graded: DataFrame, grades: int = GRADES, penalty: float = 0.001) -> SeverityModel:
    """Fit on (words, grade). Without both harmless and graded texts, the model has no words and expects grade 0."""
    least, most = graded.agg(F.min("grade"), F.max("grade")).first()
    if not most or least >= grades:
        return SeverityModel({}, [-700.0] * grades)
    counter = CountVectorizer(inputCol="words", outputCol="text", vocabSize=MAX_WORDS, minDF=3, binary=True)
    vocabulary = counter.fit(graded)
    stages = Stages(graded.sparkSession, "severity")
    # Words become numbers once for each text, not again for every step and pass.
    texts = stages.write("texts", vocabulary.transform(graded).select("text", "grade"))
    steps = texts.select("text", F.explode(F.sequence(F.lit(1), F.lit(grades))).alias("step"),
                         "grade").withColumn("label", (F.col("grade") >= F.col("step")).cast("double"))
    one_hot = OneHotEncoder(inputCol="step", outputCol="at", dropLast=False).fit(steps)
    rows = VectorAssembler(inputCols=["text", "at"], outputCol="features").transform(one_hot.transform(steps))
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, fitIntercept=False, maxIter=60).fit(
        rows.select("features", "label").coalesce(FIT_TASKS))
    stages.drop("texts")
    found = fitted.coefficients.toArray()
    words = vocabulary.vocabulary
    # The encoder also has a place for step 0, which never occurs.
    return SeverityModel({w: float(c) for w, c in zip(words, found) if c}, found[len(words) + 1:].tolist())


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade of each text. A null text counts as empty."""

    @F.pandas_udf("double")
    def expected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.expected(text) for text in texts], dtype="float64")

    return expected(F.coalesce(text, F.lit("")))


def severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on a bounded sample of the labelled documents."""
    return fit_severity(with_grades(labelled_sample(docs, labels)))
