"""Detecting sensitive spans with a learnt token model, from natural-language criteria.

An outside detector delivers labelled spans (``entity_detections``). This
module learns to find such spans itself: every whitespace-separated token of
a page is labelled with the detection covering it (or ``O`` for none), and
Spark ML's multinomial logistic regression learns the label from hashed
features of the token, its shape (``Xxxx``, ``dd-dd``), and its neighbours
on the page. Predicted tokens of the wanted labels are merged into spans:
consecutive tokens of one label make one span.

Criteria are plain language ("names and email addresses"); they are read
into labels with a fixed table of phrases before any job runs, and criteria
that name no known kind of data are rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import explode_rows
from ..session import materialize
from .redaction import let, match_spans

OUTSIDE = "O"
TOKEN = r"\S+"
FEATURES = 1 << 12
MAX_ITER = 60
REG_PARAM = 0.001

# Phrases of the criteria and the labels they name, longest phrases first so that
# "email address" is read before "address".
CRITERIA_PHRASES: tuple[tuple[str, str], ...] = (
    ("social security number", "SSN"),
    ("dates of birth", "DATE_OF_BIRTH"),
    ("date of birth", "DATE_OF_BIRTH"),
    ("company name", "ORGANIZATION"),
    ("medical record", "MEDICAL_RECORD"),
    ("account number", "ACCOUNT_NUMBER"),
    ("e-mail address", "EMAIL"),
    ("email address", "EMAIL"),
    ("credit card", "CREDIT_CARD"),
    ("ip address", "IP_ADDRESS"),
    ("phone number", "PHONE"),
    ("organization", "ORGANIZATION"),
    ("organisation", "ORGANIZATION"),
    ("birthday", "DATE_OF_BIRTH"),
    ("company", "ORGANIZATION"),
    ("address", "ADDRESS"),
    ("account", "ACCOUNT_NUMBER"),
    ("medical", "MEDICAL_RECORD"),
    ("person", "PERSON"),
    ("people", "PERSON"),
    ("e-mail", "EMAIL"),
    ("email", "EMAIL"),
    ("phone", "PHONE"),
    ("name", "PERSON"),
    ("card", "CREDIT_CARD"),
    ("ssn", "SSN"),
    ("ip", "IP_ADDRESS"),
)


KNOWN_LABELS = tuple(dict.fromkeys(label for _, label in CRITERIA_PHRASES))


def criteria_labels(criteria: str) -> tuple[str, ...]:
    """The labels that plain-language criteria ask for, in phrase order; rejects criteria naming none."""
    text = " " + re.sub(r"[^a-z0-9-]+", " ", criteria.lower()) + " "
    labels: list[str] = []
    for phrase, label in CRITERIA_PHRASES:
        pattern = r"(?<![a-z0-9-])" + re.escape(phrase) + r"(?:e?s)?(?![a-z0-9-])"
        if re.search(pattern, text):
            text = re.sub(pattern, " ", text)
            if label not in labels:
                labels.append(label)
    if not labels:
        raise ValueError(f"the criteria {criteria!r} name no kind of sensitive data")
    return tuple(labels)


def page_tokens(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per whitespace-separated token: keys, place (from 0), start, end (code points), token, features.

    A token's neighbours are read from the page's own array of tokens, so no token has to be shuffled to meet them.
    """
    text = F.col("text")

    def described(t: Column) -> Column:
        token = t["token"]
        classes = ((r"\p{Lu}", "X"), (r"\p{Ll}", "x"), (r"\p{Nd}", "d"))
        shape = token
        for pattern, letter in classes:
            shape = F.regexp_replace(shape, pattern, letter)
        return F.struct(
            t["span"]["start"].alias("start"),
            t["span"]["end"].alias("end"),
            token.alias("token"),
            F.lower(token).alias("low"),
            F.substring(shape, 1, 8).alias("shape"),
        )

    def with_neighbours(tokens: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            before, after = F.get(tokens, i - 1), F.get(tokens, i + 1)
            features = F.array(
                F.concat(F.lit("w="), t["low"]),
                F.concat(F.lit("s="), t["shape"]),
                F.concat(F.lit("p="), F.coalesce(before["low"], F.lit("<start>"))),
                F.concat(F.lit("n="), F.coalesce(after["low"], F.lit("<end>"))),
                F.concat(F.lit("ps="), F.coalesce(before["shape"], F.lit("<start>"))),
                F.concat(F.lit("ns="), F.coalesce(after["shape"], F.lit("<end>"))),
            )
            return F.struct(t["start"].alias("start"), t["end"].alias("end"), t["token"].alias("token"), features.alias("_feats"))

        return F.transform(tokens, one)

    found = F.arrays_zip(match_spans(text, TOKEN).alias("span"), F.regexp_extract_all(text, F.lit(TOKEN), 0).alias("token"))
    tokens = let(F.transform(found, described), with_neighbours)
    # A model may be applied to the padding row of a page without tokens before that row is dropped.
    features = F.coalesce("t._feats", F.array().cast("array<string>")).alias("_feats")
    return explode_rows(pages, keys, tokens, "t", position="place").select(*keys, "place", "t.start", "t.end", "t.token", features)


def labelled_tokens(tokens: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """Tokens of the pages the detector reported on, with ``label``: the covering mark's label, else ``O``.

    A detector reports only what it found, so tokens of pages it never
    reported on are not known to be free of entities and are left out.
    Marks are gathered per page (bounded by one page's detections) and joined
    to the page's tokens, so no token is compared with marks of other pages.
    """
    per_page = marks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("start", "end", "label"))).alias("_marks"))
    joined = tokens.join(per_page, keys)
    covering = F.filter(
        F.coalesce(F.col("_marks"), F.array().cast(per_page.schema["_marks"].dataType)),
        lambda m: (m["start"] <= F.col("start")) & (m["end"] >= F.col("end")),
    )
    return joined.withColumn("label", F.coalesce(F.try_element_at(covering, F.lit(1))["label"], F.lit(OUTSIDE))).drop("_marks")


@dataclass(frozen=True)
class EntityModel:
    """A fitted token model and the label names by index."""

    model: PipelineModel
    labels: tuple[str, ...]


def fit_entities(labelled: DataFrame) -> EntityModel:
    """Train the token model on tokens with ``label`` and ``_feats``.

    The training table is written first. The fit runs a job for each of its
    iterations, and Spark's driver keeps the plan and the task records of all
    of them; read back, the table has a short plan and few partitions.
    """
    labelled = materialize(labelled.select("label", "_feats"), "labelled-tokens")
    indexer = StringIndexer(inputCol="label", outputCol="_label").fit(labelled)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_feats", outputCol="_vec", numFeatures=FEATURES),
            LogisticRegression(
                featuresCol="_vec",
                labelCol="_label",
                family="multinomial",
                maxIter=MAX_ITER,
                regParam=REG_PARAM,
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
            ),
        ]
    )
    return EntityModel(pipeline.fit(indexer.transform(labelled)), tuple(indexer.labels))


def predict_tokens(fitted: EntityModel, tokens: DataFrame) -> DataFrame:
    """Adds ``predicted`` (label) and ``score`` (its probability) to tokens."""
    scored = fitted.model.transform(tokens)
    named = IndexToString(inputCol="_prediction", outputCol="predicted", labels=list(fitted.labels)).transform(scored)
    return named.withColumn("score", F.array_max(vector_to_array(F.col("_probability")))).drop(
        "_vec", "_prediction", "_probability", "_raw"
    )


def token_spans(predicted: DataFrame, keys: list[str], labels: tuple[str, ...], threshold: float) -> DataFrame:
    """Consecutive tokens predicted as one wanted label, merged: keys, start, end, label, score (mean)."""
    wanted: Column = F.col("predicted").isin(*labels) & (F.col("score") >= threshold)
    # Within a run, a token's place grows as its number among the page's tokens of that label does.
    number = F.row_number().over(Window.partitionBy(*keys, "predicted").orderBy("place"))
    return (
        predicted.filter(wanted)
        .withColumn("_run", F.col("place") - number)
        .groupBy(*keys, "predicted", "_run")
        .agg(F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"), F.avg("score").alias("score"))
        .select(*keys, "start", "end", F.col("predicted").alias("label"), "score")
    )


def detect(
    fitted: EntityModel, pages: DataFrame, keys: list[str], criteria: str, threshold: float = 0.5
) -> DataFrame:
    """Spans of the labels named by ``criteria`` on every page: keys, start, end, label, score."""
    labels = criteria_labels(criteria)
    return token_spans(predict_tokens(fitted, page_tokens(pages, keys)), keys, labels, threshold)
