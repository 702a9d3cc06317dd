"""Score toxicity using fuzzy lexicon matching and the context window around each match.

The lexicon is learned from words and stems that are common in toxic documents and rare elsewhere.
Each distinct word in a batch is looked up with a Levenshtein automaton (see `lexicon`). Matches are
weighted by the precision of the term, or of its misspellings, on the labelled documents, which
suppresses false positives from harmless words with a similar spelling. The context window splits
the weight between abuse and quotation, and logistic regression maps the sums to a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
)

from starmart.llm.arrays import (
    ArrowColumn,
    from_lists,
    offsets_from_row_numbers,
    row_numbers,
    row_sums,
    count_unique_pairs,
    to_lists,
)
from starmart.llm.lexicon import STEM_MARK, Lexicon
from starmart.llm.logistic import fit_logistic, sample_labels, sigmoid, with_intercept
from starmart.llm.shingles import shingle_sets
from starmart.llm.tasks import Columns, id_column, map_chunks, chunked_udf
from starmart.llm.words import NOT_ALPHANUMERIC, split_words
from starmart.runtime import pin_and_observe

SCORES_SCHEMA = "score double, abuse double, quotation double, terms array<string>"

# Words that introduce reported speech or a mention, and words that address the reader.
REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calls quote quoted word term sagte dit dijo".split()
)
SECOND_PERSON_WORDS = "you your you're yourself dich dein toi vous eres usted".split()

_QUOTES = "\"'“”„‘’«»"
# Punctuation kept during tokenization because it can quote a word or substitute for a letter.
_INNER_PUNCTUATION = _QUOTES + "!@$*…¡¿"
_SEPARATORS = bytes(
    code for code in NOT_ALPHANUMERIC if chr(code) not in _INNER_PUNCTUATION
)
_STEM_LENGTHS = (3, 4, 5, 6)
_MAX_TERM_LENGTH = 40
# Alternative hypotheses: a term multiplies the odds of toxicity by one of these factors.
_ODDS_FACTORS = (5, 70)
# Prior coefficients for the intercept, abuse, abuse density, strongest match and quotation.
_PRIOR = np.array([-5.0, 1.5, 2.0, 2.0, 0.0])
_HITS_SCHEMA = (
    "n_words bigint, kinds array<int>, abuse array<double>, quotation array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a lexicon, match weights and logistic coefficients.

    A match kind is encoded as twice the term index, plus 1 if the word is misspelled.
    """

    terms: pa.Array
    lexicon: Lexicon
    window_words: int
    kind_weights: np.ndarray
    coefficients: np.ndarray

    def scores(self) -> Column:
        """Return a `SCORES_SCHEMA` struct computed from the full ``text`` and no other column.

        ``score`` ranges from 0 to 1. ``abuse`` and ``quotation`` are weighted match counts, and
        ``terms`` lists the matched terms, suffixed with ``~`` if misspelled. Null or empty text
        has no matches.
        """
        kind_names = pa.array(
            [f"{term}{suffix}" for term in self.terms for suffix in ("", "~")], "string"
        )

        def score_batch(rows: pa.Table) -> Columns:
            hits = self.hits(rows["text"])
            kinds, offsets = from_lists(hits["kinds"])
            features, abuse, quotation = _build_features(hits, self.kind_weights[kinds])
            return {
                "score": sigmoid(features @ self.coefficients),
                "abuse": abuse,
                "quotation": quotation,
                "terms": to_lists(kind_names.take(kinds), offsets),
            }

        return chunked_udf(score_batch, SCORES_SCHEMA, text=_valid_text())

    def hits(self, texts: ArrowColumn) -> Columns:
        """Return the match kinds in each text, with expected abuse and quotation counts."""
        words = _NormalizedWords(texts)
        term_ids, edits = self.lexicon.match(words.vocabulary)
        positions = np.flatnonzero((term_ids >= 0)[words.ids])
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        quote_probs = words.quotation_chances(positions, text_ids, self.window_words)
        keys, inverse = np.unique_inverse(
            text_ids << 32 | (2 * term_ids + (edits > 0))[words.ids[positions]]
        )
        offsets = offsets_from_row_numbers(keys >> 32, len(texts))
        return {
            "n_words": np.diff(words.offsets),
            "kinds": to_lists(keys.astype(np.int32), offsets),
            "abuse": to_lists(np.bincount(inverse, 1 - quote_probs), offsets),
            "quotation": to_lists(np.bincount(inverse, quote_probs), offsets),
        }


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_edits: int = 2,
    window_words: int = 6,
    max_labelled: int = 50_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train on the ``text`` of up to ``max_labelled`` documents that have a ``toxic`` label.

    See `sample_labels` for null and duplicate label handling. Exact and most near duplicates count
    once, so a heavily duplicated document cannot dominate the lexicon, which keeps the top
    ``max_terms`` terms by log-likelihood ratio. ``known_terms`` are always included; without labels
    they make up the entire lexicon.
    """
    sampled_labels = sample_labels(documents, labels, "toxic", max_labelled)
    examples, metrics = pin_and_observe(
        _dedupe_examples(
            documents.select(id_column(), _valid_text()).join(sampled_labels, "doc_id")
        ),
        toxic=count_if(col("label") >= 0.5),
        count=count("*"),
    )
    base_rate = (metrics["toxic"] + 1) / (metrics["count"] + 2)
    seed_terms = list(dict.fromkeys(term.lower() for term in known_terms))
    # Raise the threshold with sample size, as a larger vocabulary yields more false positives.
    min_llr = max(6.0, 1.5 * math.log1p(metrics["count"]) - 2.5)
    learned_terms = _learn_terms(examples, base_rate, min_llr, max_terms)
    terms = list(dict.fromkeys([*seed_terms, *learned_terms]))
    doc_freqs = (
        np.array([learned_terms.get(term, (1, 1)) for term in terms]).reshape(-1, 2).T
    )
    lexicon = Lexicon(terms, max_edits)
    kind_count = 2 * len(terms)
    model = ToxicityModel(
        pa.array(terms), lexicon, window_words, np.ones(kind_count), _PRIOR
    )

    def match_batch(rows: pa.Table) -> Columns:
        return {"label": rows["label"], **model.hits(rows["text"])}

    hits = map_chunks(examples, match_batch, f"label double, {_HITS_SCHEMA}").toArrow()
    is_toxic, (kinds, offsets) = hits["label"].to_numpy() >= 0.5, from_lists(
        hits["kinds"]
    )
    class_masks = np.stack([is_toxic, ~is_toxic])[:, row_numbers(offsets)]
    class_counts = np.stack(
        [np.bincount(kinds[mask], minlength=kind_count) for mask in class_masks]
    )

    def compute_weights(kinds: np.ndarray, held_out: np.ndarray | int) -> np.ndarray:
        term_ids, is_exact = kinds // 2, kinds % 2 == 0
        toxic, clean = doc_freqs[:, term_ids] - held_out * is_exact
        is_significant = (
            np.maximum(*_log_likelihood_ratios(toxic, clean, base_rate)) >= min_llr
        )
        expected = np.where(
            term_ids < len(seed_terms), 1, is_significant * toxic / (toxic + clean + 1)
        )
        toxic, clean = class_counts[:, kinds] - held_out
        observed = (toxic + expected * np.where(is_exact, 1, 0.9)) / (toxic + clean + 1)
        return np.minimum(expected, observed) ** 2

    # Use leave-one-out weights so each training example is scored like an unseen document.
    features, _, _ = _build_features(hits, compute_weights(kinds, class_masks))
    return replace(
        model,
        kind_weights=compute_weights(np.arange(kind_count), 0),
        coefficients=fit_logistic(
            features, is_toxic.astype(float), np.eye(len(_PRIOR)), _PRIOR
        ),
    )


class _NormalizedWords:
    """Tokenized texts, with words lowercased and stripped of surrounding punctuation."""

    def __init__(self, texts: ArrowColumn):
        self._raw = split_words(texts, _SEPARATORS)
        self._spellings = self._raw.vocabulary.cast(pa.string())
        normalized = pc.utf8_lower(
            pc.utf8_trim(self._spellings, _INNER_PUNCTUATION)
        ).dictionary_encode()
        self.vocabulary: pa.Array = normalized.dictionary
        self.ids: np.ndarray = normalized.indices.to_numpy()[self._raw.ids]
        self.offsets: np.ndarray = self._raw.offsets

    def quotation_chances(
        self, positions: np.ndarray, text_ids: np.ndarray, radius: int
    ) -> np.ndarray:
        """Estimate the probability that the word at each position is quoted or reported speech."""
        window = positions[:, None] + np.arange(-radius, radius + 1)
        in_bounds = (window >= self.offsets[text_ids, None]) & (
            window < self.offsets[text_ids + 1, None]
        )
        unique_ids, inverse = np.unique_inverse(self._raw.ids.take(window, mode="clip"))
        tokens = self._spellings.take(unique_ids)
        stripped = pc.utf8_trim(tokens, _INNER_PUNCTUATION)

        def any_in_window(flags: pa.Array, columns: slice) -> np.ndarray:
            is_set = flags.to_numpy(zero_copy_only=False)[inverse] & in_bounds
            return is_set[:, columns].any(axis=1)

        before = slice(radius + 1)
        after = slice(radius, None)
        has_open_quote = any_in_window(
            pc.match_substring_regex(tokens, f"^[{_QUOTES}]."), before
        )
        has_close_quote = any_in_window(
            pc.match_substring_regex(tokens, f"[{_QUOTES}]!*$"), after
        )
        is_reported = any_in_window(
            pc.is_in(stripped, pa.array(REPORTED_SPEECH_WORDS)), before
        )
        is_second_person = any_in_window(
            pc.is_in(stripped, pa.array(SECOND_PERSON_WORDS)), slice(None)
        )
        return sigmoid(
            -3.0
            + 4.5 * (has_open_quote & has_close_quote)
            + 3 * is_reported
            - 1.5 * is_second_person
        )


def _valid_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def _dedupe_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, which near duplicates usually share."""

    def compute_min_hashes(rows: pa.Table) -> Columns:
        shingles, offsets = shingle_sets(rows["text"], 3)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]] * (
            np.diff(offsets) > 0
        )
        return {"lowest": min_hashes}

    dedupe_key = chunked_udf(compute_min_hashes, "lowest bigint", text=col("text"))[
        "lowest"
    ].alias("family")
    keyed_examples = examples.select("text", "label", dedupe_key)
    return keyed_examples.groupBy("family", "label").agg(F.min("text").alias("text"))


def _log_likelihood_ratios[T: (Column, np.ndarray)](
    toxic: T, clean: T, base_rate: float
) -> list[T]:
    """Return the log-likelihood ratio of a term's document counts for each of `_ODDS_FACTORS`."""
    return [
        toxic * math.log(factor)
        - (toxic + clean) * math.log1p(base_rate * (factor - 1))
        for factor in _ODDS_FACTORS
    ]


def _learn_terms(
    examples: DataFrame, base_rate: float, min_llr: float, max_terms: int
) -> dict[str, tuple[int, int]]:
    """Map the top words and stems to (toxic, clean) document counts, highest precision first."""
    toxic, clean = col("toxic"), col("clean")
    llr = greatest(*_log_likelihood_ratios(toxic, clean, base_rate))
    top_terms = (
        map_chunks(
            examples, _document_frequencies, "term string, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((llr >= min_llr) & F.length("term").between(2, _MAX_TERM_LENGTH))
        .orderBy(llr.desc(), "term")
        .take(max_terms)
    )
    top_terms.sort(
        key=lambda row: ((row.clean + 1) / row.toxic, -len(row.term.rstrip(STEM_MARK)))
    )
    return {row.term: (row.toxic, row.clean) for row in top_terms}


def _document_frequencies(rows: pa.Table) -> Columns:
    words = _NormalizedWords(rows["text"])
    is_toxic = rows["label"].to_numpy() >= 0.5
    text_ids, word_ids, _ = count_unique_pairs(row_numbers(words.offsets), words.ids)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[word_ids]

    def count_documents(
        terms: pa.Array, text_ids: np.ndarray, term_ids: np.ndarray
    ) -> pa.Table:
        total = np.bincount(term_ids, minlength=len(terms))
        toxic = np.bincount(term_ids[is_toxic[text_ids]], minlength=len(terms))
        return pa.table({"term": terms, "toxic": toxic, "clean": total - toxic}).filter(
            total > 0
        )

    tables = [count_documents(words.vocabulary, text_ids, word_ids)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        has_stem = word_lengths >= length
        pairs = count_unique_pairs(
            text_ids[has_stem], stems.indices.to_numpy()[word_ids[has_stem]]
        )
        stem_terms = pc.binary_join_element_wise(stems.dictionary, STEM_MARK, "")
        tables.append(count_documents(stem_terms, *pairs[:2]))
    return pa.concat_tables(tables)


def _build_features(
    hits: Columns, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix and each text's weighted abuse and quotation counts."""
    abuse_counts, offsets = from_lists(hits["abuse"])
    abuse = row_sums(weights * abuse_counts, offsets, float)
    quotation = row_sums(weights * from_lists(hits["quotation"])[0], offsets, float)
    max_weight = np.zeros(len(abuse))
    np.maximum.at(
        max_weight, row_numbers(offsets), weights * np.minimum(abuse_counts, 1)
    )
    density = np.log1p(200 * abuse / (np.asarray(hits["n_words"]) + 20))
    columns = [np.log1p(abuse), density, max_weight, np.log1p(quotation)]
    return with_intercept(np.column_stack(columns)), abuse, quotation
