"""Lexicon-based toxicity scoring with fuzzy matching and context-aware weighting.

Each exact or fuzzy match of a term contributes evidence, weighted by its context window: an insult
addressed to the reader counts double, while a quoted or reported one is down-weighted. Labelled
documents are used to extend the built-in lexicon, fit term weights and calibrate the score. In languages
with inflection and compounding each form of an insult is rare, so forms are also aggregated by stem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadmill.llm.frames import Batches, Columns, annotate, map_batches, text_slices
from leadmill.llm.lexicon_trie import STEM_MARK, LexiconTrie
from leadmill.llm.minhash import MinHash
from leadmill.llm.words import Words, join_with_newlines, byte_class
from leadmill.session import materialise

# Built-in English insults, used even when there are no labelled documents.
INSULTS = (
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot imbecile jackass loser lowlife moron "
    "nitwit numbskull scum scumbag stupid"
).split()
# Context cues for direct address and for reported or mentioned speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself du dich dir dein tu toi vous usted ustedes".split()
)
REPORTED_SPEECH_WORDS = (
    "said says called calling wrote quoted quote reported word words term slur insult "
    "sagte nannte schrieb wort dit écrit mot dijo llamó escribió palabra"
).split()

CONTEXT_WORDS = 5
PASSAGE_WORDS = 100
QUOTED_FACTOR = 0.2
ADDRESSED_FACTOR = 2.0
MAX_TERM_WEIGHT = 6.0
MAX_TERM_LETTERS = 30
STEM_LETTERS = range(5, 9)
REJECTION_THRESHOLD = 0.7

_WORD_BYTES = byte_class(rb"[0-9A-Za-z@$*\x80-\xFF]")
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_QUOTATION_MARKS = "[“”„«»]"
_WIDE_PUNCTUATION = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{3003}\x{1F000}-\x{1FAFF}]"
)

# Prior for built-in terms, as toxic document pseudocounts: (exact spelling, misspelled).
_BUILT_IN_PSEUDOCOUNTS = (100, 25)
# Expected fraction of a term's occurrences that are misspelled.
_MISSPELLED_SHARE = 0.05
_PRIOR_COEFFICIENTS = np.array([-7.0, 4.0, -2.0])
_PRIOR_STRENGTH = 0.1
# G-test critical value at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_MIN_STEM_FORMS = 3
_DEDUP_MINHASH = MinHash(permutations=32, band_rows=4)


def _tokenise_and_normalize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the words, their dictionary codes and the vocabulary, lower-cased and with leetspeak normalised."""
    texts = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _QUOTATION_MARKS, '"'), _WIDE_PUNCTUATION, " "
    )
    words = Words(texts, _WORD_BYTES)
    codes, raw_vocabulary = words.encode(lower=True)
    trimmed = pc.ascii_rtrim(
        pc.ascii_ltrim(raw_vocabulary.view(pa.large_string()), "*@"), "*$"
    )
    lines = (
        join_with_newlines(trimmed)
        .translate(_LEETSPEAK_TABLE)
        .decode(errors="replace")
        .lower()
    )
    normalised = pc.split_pattern(pa.array([lines]), "\n").flatten().dictionary_encode()
    return words, normalised.indices.to_numpy()[codes], normalised.dictionary


def _is_in(tokens: pa.Array, values: Sequence[str]) -> np.ndarray:
    return pc.is_in(tokens, value_set=pa.array(values, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _has_cue(words: Words, hits: np.ndarray, is_cue: np.ndarray) -> np.ndarray:
    """Return whether each hit has a cue word in its context window, clipped to the boundaries of its text."""
    cues = np.flatnonzero(is_cue)
    text_idx = words.owner[hits]
    window_start = np.maximum(hits - CONTEXT_WORDS, words.bounds[text_idx])
    window_end = np.minimum(hits + CONTEXT_WORDS + 1, words.bounds[text_idx + 1])
    return np.searchsorted(cues, window_end) > np.searchsorted(cues, window_start)


def _in_quotes(words: Words, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is enclosed in quotation marks on the same line."""
    data = np.frombuffer(words.data, np.uint8)
    offsets = words.starts[hits]
    quotes = np.flatnonzero(data == ord('"'))
    newlines = np.concatenate([[-1], np.flatnonzero(data == ord("\n"))])
    line = np.searchsorted(newlines, offsets)
    before_line, before_hit, before_end = np.searchsorted(
        quotes, [newlines[line - 1], offsets, newlines[line]]
    )
    return ((before_hit - before_line) % 2 == 1) & (before_end > before_hit)


def _max_passage_scores(
    words: Words, hits: np.ndarray, phrase_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum evidence in a sliding ``PASSAGE_WORDS`` window. Phrases count at first occurrence."""
    text_idx = words.owner[hits]
    hit_idx = np.arange(len(hits))
    # A hit contributes to the windows that start at any hit from ``first_window`` up to itself.
    first_window = np.searchsorted(
        hits, np.maximum(hits - PASSAGE_WORDS + 1, words.bounds[text_idx])
    )
    order = np.argsort(phrase_ids, kind="stable")
    repeats = np.flatnonzero(np.diff(phrase_ids[order]) == 0)
    np.maximum.at(first_window, order[repeats + 1], order[repeats] + 1)
    # Use fixed-point integers so that rounding errors in the cumulative sum do not leak between texts.
    fixed_weights = np.rint(weights * 2**30).astype(np.int64)
    deltas = np.zeros(len(hits) + 1, np.int64)
    np.add.at(deltas, first_window, fixed_weights)
    deltas[hit_idx + 1] -= fixed_weights
    max_scores = np.zeros(len(words.counts))
    np.maximum.at(max_scores, text_idx, deltas.cumsum()[:-1] / 2**30)
    return max_scores


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights for exact matches (column 0) and misspellings (column 1).

    ``ordinary_words`` is an allowlist of words that are one edit from a term, or match a stem, but are
    ignored because they are common in clean text.
    """

    terms: Sequence[str]
    trie: LexiconTrie
    weights: np.ndarray
    ordinary_words: Sequence[str] = ()

    def evidence(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return per-text word counts, hit counts (all, misspelled, quoted), and total and maximum passage evidence."""
        words, codes, vocabulary = _tokenise_and_normalize(texts)
        term_by_code, edits_by_code = self.trie.match(vocabulary)
        misspelled_by_code = np.minimum(edits_by_code, 1)
        is_match = (term_by_code >= 0) & ~_is_in(vocabulary, self.ordinary_words)
        is_match[is_match] = (
            self.weights[term_by_code[is_match], misspelled_by_code[is_match]] > 0
        )
        hits = np.flatnonzero(is_match[codes])
        text_idx = words.owner[hits]
        term_idx = term_by_code[codes[hits]]
        misspelled = misspelled_by_code[codes[hits]]

        addressed = _has_cue(
            words, hits, _is_in(vocabulary, SECOND_PERSON_WORDS)[codes]
        )
        quoted = _in_quotes(words, hits) | (
            _has_cue(words, hits, _is_in(vocabulary, REPORTED_SPEECH_WORDS)[codes])
            & ~addressed
        )
        weights = self.weights[term_idx, misspelled] * np.select(
            [quoted, addressed], [QUOTED_FACTOR, ADDRESSED_FACTOR], 1
        )

        # Count a term once per distinct phrase, so that repeated lines do not inflate the score.
        prev_word = np.maximum(hits - 1, words.bounds[text_idx])
        next_word = np.minimum(hits + 1, words.bounds[text_idx + 1] - 1)
        phrases = np.column_stack(
            [text_idx, term_idx, codes[prev_word], codes[next_word]]
        )
        _, phrase_ids, phrase_counts = np.unique(
            phrases, axis=0, return_inverse=True, return_counts=True
        )
        return {
            "n_words": words.counts,
            "n_terms": np.bincount(text_idx, minlength=len(texts)),
            "n_misspelled": np.bincount(text_idx[misspelled > 0], minlength=len(texts)),
            "n_quoted": np.bincount(text_idx[quoted], minlength=len(texts)),
            "evidence": np.bincount(
                text_idx, weights / phrase_counts[phrase_ids], len(texts)
            ),
            "passage_evidence": _max_passage_scores(words, hits, phrase_ids, weights),
        }


def _features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the calibration feature matrix. Length is included because longer texts have more chance matches."""
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 100)]
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its evidence to a probability."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and the counts ``n_terms``, ``n_misspelled`` and ``n_quoted``, without a shuffle.

        The score is the maximum over the whole text and every window of ``PASSAGE_WORDS`` consecutive words.
        It depends only on the text, so duplicate rows get the same score. Null and empty texts are scored
        as having no matches.
        """
        return annotate(
            documents,
            self._scores,
            "score double, n_terms long, n_misspelled long, n_quoted long",
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.mapInArrow(
            partial(self._accepted, threshold), documents.schema
        )

    def _scores(self, batch: pa.RecordBatch) -> Columns:
        stats = self.lexicon.evidence(batch["text"])
        doc_margin = _features(stats["evidence"], stats["n_words"]) @ self.coefficients
        passage_margin = (
            _features(
                stats["passage_evidence"], np.full(len(doc_margin), PASSAGE_WORDS)
            )
            @ self.coefficients
        )
        score = _logistic(
            np.where(
                stats["n_words"] > PASSAGE_WORDS,
                np.maximum(doc_margin, passage_margin),
                doc_margin,
            )
        )
        return score, stats["n_terms"], stats["n_misspelled"], stats["n_quoted"]

    def _accepted(self, threshold: float, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(self._scores(batch)[0] < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    built_in: Sequence[str] = tuple(INSULTS),
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the lower-case ``built_in`` terms.

    At most ``max_examples`` labelled ids are sampled by hash, and near-duplicates are removed within each label.
    Three quarters of the texts are used to learn up to ``max_terms`` additional terms and all weights; the rest
    are held out for calibration. Null labels are ignored, and an id with conflicting labels is treated as toxic.
    Without labels, only the built-in terms are used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = _deduplicate_examples(
        examples.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    )
    lexicon = _learn_lexicon(examples.filter("NOT calibrates"), built_in, max_terms)

    def compute_evidence(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            stats = lexicon.evidence(batch["text"])
            yield batch["doc_id"], batch["toxic"], stats["evidence"], stats["n_words"]

    evidence_df = (
        map_batches(
            examples.filter("calibrates"),
            compute_evidence,
            "doc_id long, toxic int, evidence double, n_words long",
        )
        .groupBy("doc_id")
        .agg(F.expr("max(struct(toxic, evidence, n_words)) AS strongest"))
        .select("strongest.*")
    )
    # Toxic examples with no evidence are mislabelled or undetectable by a lexicon, and would only flatten the curve.
    calibration_rows = sorted(evidence_df.filter("toxic = 0 OR evidence > 0").collect())
    toxic, evidence, n_words = np.array(calibration_rows, float).reshape(-1, 3).T
    return ToxicityModel(lexicon, _calibrate(_features(evidence, n_words), toxic))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates within each label, keeping ids that are the smallest in all their MinHash buckets.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """

    def compute_band_keys(batch: pa.RecordBatch) -> Columns:
        signatures = _DEDUP_MINHASH.minima(
            _DEDUP_MINHASH.shingle_sets(batch["text"], exact=False)
        )
        return (list(_DEDUP_MINHASH.band_keys(signatures)),)

    with_bands = materialise(
        annotate(examples, compute_band_keys, "bands array<long>"), "examples"
    )
    band_keys = with_bands.select(
        "doc_id", "toxic", F.posexplode("bands").alias("band", "key")
    )
    min_id_counts = (
        band_keys.groupBy("toxic", "band", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_ids = min_id_counts.filter(
        F.col("count") >= _DEDUP_MINHASH.permutations // _DEDUP_MINHASH.band_rows
    )
    return with_bands.drop("bands").join(
        F.broadcast(materialise(canonical_ids, "originals")), "doc_id", "left_semi"
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, regularised towards the prior for stability with few labels."""
    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(200):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        words, codes, vocabulary = _tokenise_and_normalize(batch["text"])
        text_idx, code = np.divmod(
            pc.unique(pa.array(words.owner * len(vocabulary) + codes)).to_numpy(),
            len(vocabulary),
        )
        is_toxic = batch["toxic"].to_numpy()[text_idx] == 1
        yield vocabulary, *(
            np.bincount(code[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )


def _find_term_variants(
    terms: Sequence[str], trie: LexiconTrie, batches: Batches
) -> Iterator[Columns]:
    """Yield the words that are misspellings of a term or match a stem, with the index of the matched term."""
    for batch in batches:
        term_idx = trie.match(batch["word"])[0]
        is_variant = (term_idx >= 0) & ~_is_in(batch["word"], terms)
        yield *batch.filter(is_variant).columns, term_idx[is_variant]


def _find_stems(vocabulary: DataFrame) -> DataFrame:
    """Return the prefixes shared by several words in toxic documents, with counts summed over all their forms."""
    return (
        vocabulary.withColumn("letters", F.explode(F.lit(list(STEM_LETTERS))))
        .filter("letters <= length(word)")
        .groupBy(F.concat(F.left("word", "letters"), F.lit(STEM_MARK)).alias("word"))
        .agg(
            F.expr("sum(toxic) AS toxic"),
            F.expr("sum(clean) AS clean"),
            F.expr("count_if(toxic > 0) AS forms"),
        )
        .filter(F.col("forms") >= _MIN_STEM_FORMS)
        .drop("forms")
    )


def _select_discriminative_terms(
    vocabulary: DataFrame, prior_odds: float, max_terms: int
) -> list[Row]:
    """Return the words and stems strongly over-represented in toxic documents, by descending G statistic.

    The significance threshold rises with the number of candidates to keep the expected number of false
    positives below one. If one stem is a prefix of another, only the more significant is kept.
    """
    candidates = materialise(
        vocabulary.union(_find_stems(vocabulary)).filter("toxic + clean >= 3"),
        "candidate-terms",
    )
    toxic_rate = prior_odds / (1 + prior_odds)
    g_statistic = F.expr(
        f"2 * toxic * ln(toxic / (toxic + clean) / {toxic_rate}D)"
        f" + if(clean = 0, 0, 2 * clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D))"
    )
    ranked = (
        candidates.filter(
            (F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean") * 8 * prior_odds)
        )
        .filter(
            g_statistic
            >= max(_SIGNIFICANCE_THRESHOLD, 2 * math.log1p(candidates.count()))
        )
        .orderBy(g_statistic.desc(), F.length("word").desc(), "word")
    )
    selected, stems = [], []
    for term in ranked.limit(max_terms).collect():
        if term.word.endswith(STEM_MARK):
            stem = term.word.removesuffix(STEM_MARK)
            if any(
                stem.startswith(existing) or existing.startswith(stem)
                for existing in stems
            ):
                continue
            stems.append(stem)
        selected.append(term)
    return selected


def _learn_lexicon(
    examples: DataFrame, built_in: Sequence[str], max_terms: int
) -> Lexicon:
    """Add discriminative terms to the built-in ones, and weight each by its toxic-to-clean log frequency ratio."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    prior_odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts = map_batches(
        examples, _count_document_frequencies, "word string, toxic long, clean long"
    )
    candidates = counts.filter(F.length("word").between(1, MAX_TERM_LETTERS))
    vocabulary = materialise(candidates.groupBy("word").agg(*sum_exprs), "vocabulary")

    built_in_rows = vocabulary.filter(F.col("word").isin(*built_in)).collect()
    term_counts = {
        row.word: row
        for row in _select_discriminative_terms(vocabulary, prior_odds, max_terms)
        + built_in_rows
    }
    terms = sorted(
        {*built_in, *term_counts}, key=lambda term: (term not in built_in, term)
    )
    trie = LexiconTrie(terms)

    variants = map_batches(
        vocabulary,
        partial(_find_term_variants, terms, trie),
        "word string, toxic long, clean long, term int",
    )
    variants = materialise(variants, "variants")
    allowlist = (
        variants.filter("clean >= 2 AND clean > toxic")
        .orderBy(F.desc("clean"), "word")
        .limit(10 * max_terms)
    )
    variant_counts_df = (
        variants.join(F.broadcast(allowlist), "word", "left_anti")
        .groupBy("term")
        .agg(*sum_exprs)
    )
    variant_counts = {row.term: row for row in variant_counts_df.collect()}

    def compute_weight(doc_counts: Row, pseudocount: float) -> float:
        ratio = (doc_counts.toxic + pseudocount) / (doc_counts.clean + 1) / prior_odds
        return float(np.log(np.clip(ratio, 1, np.exp(MAX_TERM_WEIGHT))))

    zero_counts, weights = Row(toxic=0, clean=0), []
    for index, term in enumerate(terms):
        exact_prior, misspelled_prior = (
            _BUILT_IN_PSEUDOCOUNTS if term in built_in else (0, 0)
        )
        # A stem's counts exclude forms that are separate terms or are on the allowlist.
        exact_counts = (
            variant_counts.get(index, zero_counts)
            if term.endswith(STEM_MARK)
            else term_counts.get(term, zero_counts)
        )
        misspelled_weight = compute_weight(
            variant_counts.get(index, zero_counts),
            misspelled_prior + _MISSPELLED_SHARE * exact_counts.toxic,
        )
        weights.append(
            (
                compute_weight(exact_counts, exact_prior),
                min(misspelled_weight, compute_weight(exact_counts, exact_prior)),
            )
        )
    return Lexicon(
        terms,
        trie,
        np.array(weights).reshape(-1, 2),
        [row.word for row in allowlist.collect()],
    )
