"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over a paragraph's word unigrams and bigrams predicts a licence family
or ``unknown``. Probabilities are calibrated on held-out examples. A prediction is confirmed only if the
paragraph also contains most of the n-grams in one of that family's templates.

Training uses MLlib. Scanning is a single projection of SQL expressions, with no shuffle or Python on executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.frames import constant, create_literal_df
from leadmill.llm.license_notices import UNKNOWN, notices
from leadmill.session import materialise

# A newline ends a paragraph unless the next line starts in lowercase, ignoring indentation and comment markers.
PARAGRAPH_BREAK = r"\n(?![ \t#*/]*+\p{Ll})"
_STOP_WORDS = "a an and are as at be for in is it of on or that the this to was with dem die er und los".split()
_NUM_VARIANTS = 6
_UNIGRAM_WEIGHT = 0.2
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _tokenise(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9\p{L}]++"), 0)


def _remove_stop_words(words: Column) -> Column:
    return F.filter(words, lambda word: ~word.isin(*_STOP_WORDS))


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of an array of words."""
    return F.array_union(
        words,
        F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))),
    )


def _log_sum_exp(values: Column) -> Column:
    return _let(
        F.array_max(values),
        lambda max_value: max_value
        + F.log(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_value))
        ),
    )


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with calibrated intercepts, n-gram weights and n-gram templates for each family."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]

    def _weights_of(self, ngram: Column) -> Column:
        """Look up an n-gram's weights in small hash-bucketed maps, because Spark scans map literals linearly."""
        buckets: list[dict] = [{} for _ in range(len(self.weights) + 1)]
        for term, weights in self.weights.items():
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weights
        bucket = (F.crc32(ngram) % len(buckets)).cast("int")
        return F.try_element_at(
            constant(buckets, "array<map<string, array<double>>>")[bucket], ngram
        )

    def _logits(self, ngrams: Column) -> Column:
        ngram_weights = F.array_compact(
            F.transform(ngrams, lambda ngram: self._weights_of(ngram))
        )
        intercepts = constant(list(self.intercepts), "array<double>")
        return F.aggregate(
            ngram_weights,
            intercepts,
            lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
        )

    def _notice(
        self, paragraph_index: Column, ngrams: Column, logits: Column
    ) -> Column:
        """Return the predicted family with its probability and template similarity, or null for ``unknown``."""
        best_index = (F.array_position(logits, F.array_max(logits)) - 1).cast("int")
        family = constant(list(self.families), "array<string>")[best_index]
        templates = constant(
            [self.templates.get(name, []) for name in self.families],
            "array<array<array<string>>>",
        )
        containment_scores = F.transform(
            templates[best_index],
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
        notice = F.struct(
            paragraph_index.alias("paragraph"),
            family.alias("family"),
            F.exp(F.array_max(logits) - _log_sum_exp(logits)).alias("probability"),
            F.coalesce(F.array_max(containment_scores), F.lit(0.0)).alias("similarity"),
        )
        return F.when(family != UNKNOWN, notice)

    def _classify(self, paragraph_index: Column, words: Column) -> Column:
        """Classify a paragraph only if it has at least two distinct vocabulary words, so most skip n-gram extraction."""
        known_words = F.filter(
            words,
            lambda word: word.isin(
                *(ngram for ngram in self.weights if " " not in ngram)
            ),
        )
        notice = _let(
            _let(_remove_stop_words(words), _extract_ngrams),
            lambda ngrams: _let(
                self._logits(ngrams),
                lambda logits: self._notice(paragraph_index, ngrams, logits),
            ),
        )
        return F.when(F.size(F.array_distinct(known_words)) > 1, notice)

    def scan(
        self,
        documents: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.75,
    ) -> DataFrame:
        """Classify each paragraph in the ``text`` column and add two columns:

        * ``notices``: one struct per paragraph with a predicted family (zero-based ``paragraph``, ``family``,
          ``probability``, ``similarity``, ``confirmed``). Similarity is the highest fraction of a family template's
          n-grams found in the paragraph. A notice is confirmed if it meets both thresholds.
        * ``license``: the family of the most probable confirmed notice (the first on a tie), or ``unknown``.

        Null and empty texts have no notices. Rows are processed independently, regardless of length or id.
        """

        def classify_paragraph(paragraph: Column, index: Column) -> Column:
            return _let(
                _tokenise(paragraph), lambda words: self._classify(index, words)
            )

        def add_confirmed_flag(notice: Column) -> Column:
            is_confirmed = (notice.probability >= min_probability) & (
                notice.similarity >= min_similarity
            )
            return notice.withField("confirmed", is_confirmed)

        paragraphs = F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK)
        detected_notices = F.transform(
            F.array_compact(F.transform(paragraphs, classify_paragraph)),
            add_confirmed_flag,
        )
        ranking_keys = F.transform(
            F.filter("notices", lambda notice: notice.confirmed),
            lambda notice: F.struct(
                notice.probability, -notice.paragraph, notice.family.alias("family")
            ),
        )
        # A generator (explode) stops the optimiser from inlining the scan into every expression that uses its result.
        scanned_df = documents.drop("notices", "license").select(
            "*", F.explode(F.array(detected_notices)).alias("notices")
        )
        return scanned_df.withColumn(
            "license", F.coalesce(F.array_max(ranking_keys).family, F.lit(UNKNOWN))
        )


def built_in_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in examples (``family``, ``text``): notices for 14 families and ``unknown`` hard negatives."""
    return create_literal_df(spark, notices(), "family string, text string")


def fit_license_model(
    examples: DataFrame, max_examples: int = 20_000, max_ngrams: int = 5_000
) -> LicenseModel:
    """Train on at most ``max_examples`` labelled paragraphs (``family``, ``text``), some of which must be ``unknown``.

    Each example also serves as a template for its family. To keep any single word from dominating, examples are
    augmented with word dropout and each vocabulary word is added on its own as an ``unknown`` example. One variant
    is held out to calibrate the temperature and the ``unknown`` logit offset. The vocabulary is limited to the
    ``max_ngrams`` most frequent n-grams.
    """
    sampled_df = (
        examples.dropna(subset=["family", "text"])
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    retained_words = F.filter(
        _remove_stop_words(_tokenise(F.col("text"))),
        lambda _, i: (F.col("variant") < 2)
        | (F.pmod(F.xxhash64("text", "variant", i), F.lit(8)) > 0),
    )
    variants_df = sampled_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
    )
    variants_df = materialise(
        variants_df.select(
            "family", "variant", _let(retained_words, _extract_ngrams).alias("grams")
        ),
        "license-examples",
    )

    templates: dict[str, list] = {}
    for family, ngrams in (
        variants_df.filter("variant = 0 AND size(grams) > 0")
        .select("family", "grams")
        .collect()
    ):
        templates.setdefault(family, []).append(ngrams)
    families = sorted(templates)
    if UNKNOWN not in families or len(families) < 2:
        raise ValueError(
            f"The examples need a licence family and some paragraphs labelled {UNKNOWN!r}"
        )
    ngram_counts_df = (
        variants_df.filter("variant = 0")
        .select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
    )
    vocabulary = [
        row.gram
        for row in ngram_counts_df.orderBy(F.desc("count"), "gram")
        .limit(max_ngrams)
        .collect()
    ]

    label = (
        F.array_position(constant(families, "array<string>"), F.col("family")).cast(
            "int"
        )
        - 1
    )
    class_weight = constant(
        [1 / len(templates[family]) for family in families], "array<double>"
    )[label]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    negative_ngrams = [[]] * 50 + [[ngram] for ngram in vocabulary if " " not in ngram]
    negatives = [
        (UNKNOWN, i % _NUM_VARIANTS, ngrams, _UNIGRAM_WEIGHT)
        for i, ngrams in enumerate(negative_ngrams)
    ]
    negatives = create_literal_df(
        examples.sparkSession,
        negatives,
        "family string, variant int, grams array<string>, weight double",
    )
    weighted_df = (
        variants_df.filter(label >= 0)
        .withColumn("weight", class_weight)
        .unionByName(negatives)
    )
    features_df = vectorizer.transform(weighted_df).withColumn("label", label)
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    )
    model = estimator.fit(features_df.filter(F.col("variant") < _NUM_VARIANTS - 1))

    holdout_df = model.transform(
        features_df.filter(F.col("variant") == _NUM_VARIANTS - 1)
    )
    temperature, offset = _calibrate(holdout_df, families.index(UNKNOWN))
    intercepts = model.interceptVector.toArray().tolist()
    intercepts[families.index(UNKNOWN)] += offset
    weights = (model.coefficientMatrix.toArray().T / temperature).round(3).tolist()
    del templates[UNKNOWN]
    return LicenseModel(
        families,
        [value / temperature for value in intercepts],
        dict(zip(vocabulary, weights, strict=True)),
        templates,
    )


def _calibrate(holdout_df: DataFrame, unknown_index: int) -> tuple[float, float]:
    """Grid search for the temperature and ``unknown`` logit offset that minimise the weighted log loss."""
    grid_df = (
        holdout_df.select(
            "label", "weight", vector_to_array("rawPrediction").alias("raw")
        )
        .withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("offset", F.explode(F.lit(list(_UNKNOWN_OFFSETS))))
        .withColumn(
            "logits",
            F.expr(
                f"transform(raw, (logit, i) -> (logit + if(i = {unknown_index}, offset, 0)) / temperature)"
            ),
        )
    )
    loss = F.sum(
        F.col("weight")
        * (_log_sum_exp(F.col("logits")) - F.col("logits")[F.col("label")])
    )
    losses_df = grid_df.groupBy("temperature", "offset").agg(loss.alias("loss"))
    best_params = losses_df.orderBy("loss", "temperature", "offset").first()
    return best_params.temperature, best_params.offset
