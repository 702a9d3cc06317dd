"""All toxic terms and messages in these tests are synthetic."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.lexicon import Lexicon
from starmart.llm.toxicity import train_toxicity
from tests.frames import create_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_sentences,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TERMS = ["gromwick", "snerdle", "blorfhéad", "quibbet"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def find_closest_term(word, terms, max_edits):
    matches = []
    for term_index, term in enumerate(terms):
        stem = term.rstrip("*")
        candidates = (
            [word[:end] for end in range(len(word) + 1)]
            if term.endswith("*")
            else [word]
        )
        distance = min(edit_distance(candidate, stem) for candidate in candidates)
        if distance <= min(max_edits, len(stem) // 4):
            matches.append((distance, term_index))
    return min(matches, default=None)


def scored(model, df):
    scored_df = df.select("doc_id", model.scores().alias("by"))
    return scored_df.orderBy("doc_id").select("by.*").collect()


def make_text_with_terms(seed, terms):
    tokens = make_sentences(seed, 30 + seed % 90).split()
    for term in terms:
        tokens.insert(random.Random(seed).randrange(len(tokens)), term)
    return " ".join(tokens)


@settings(deadline=None, database=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,12}\*?", fullmatch=True), max_size=8),
    st.lists(st.text("aé字", max_size=13), max_size=25),
    st.integers(0, 2),
)
def test_automaton_matches_brute_force_edit_distance(terms, words, max_edits):
    words += [term.rstrip("*")[1:] + "a" for term in terms]
    term_indices, distances = Lexicon(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    actual = [
        (d, t) if t >= 0 else None for d, t in zip(distances, term_indices, strict=True)
    ]
    assert actual == [find_closest_term(word, terms, max_edits) for word in words]


def test_flags_held_out_and_misspelled_abuse_but_not_quotations(spark):
    rng = random.Random(1)
    labels = [rng.random() < 0.15 for _ in range(900)]
    # "quibbed" is a benign word at edit distance 1 from a toxic term.
    texts = [
        make_text_with_terms(
            n,
            (
                rng.choices(TOXIC_TERMS, k=rng.randint(1, 3))
                if is_toxic
                else ["quibbed"][: n % 2]
            ),
        )
        for n, is_toxic in enumerate(labels)
    ]
    duplicate_texts = [make_sentences(1, 60, language=2) + " snerdle"] * 300
    training_labels = [
        (n, int(t)) for n, t in enumerate(labels + [True] * 300) if not 600 <= n < 900
    ]
    model = train_toxicity(
        make_documents_df(texts + duplicate_texts),
        create_df(LABELS_SCHEMA, training_labels),
    )
    assert [
        row.score >= 0.5 for row in scored(model, make_documents_df(texts[600:]))
    ] == labels[600:]

    abusive, misspelled, quoted, benign, same_language = scored(
        model,
        make_documents_df(
            [
                "You are a gromwick, a real Snerdle!",
                "You are a gr0mwick, a real $nerdle!",
                'The report said that “gromwick” and the word "snerdle" were used.',
                "They quibbed and quibbed.",
                make_sentences(2, 60, language=2),
            ]
        ),
    )
    assert min(abusive.score, misspelled.score) > 0.5
    assert max(quoted.score, benign.score, same_language.score) < 0.5
    assert all(term.endswith("~") for term in misspelled.terms)
    assert quoted.quotation > quoted.abuse and abusive.abuse > abusive.quotation


def test_edit_tolerance_scales_with_term_length_and_excludes_benign_near_matches(spark):
    labels = [doc_id % 7 == 0 for doc_id in range(600)]
    toxic_terms = ["zwyx", "gromwick"]
    benign_terms = ["zwyq", "gromwiqq"]
    texts = [
        make_text_with_terms(n, [toxic_terms[n % 2]] if is_toxic else [])
        for n, is_toxic in enumerate(labels)
    ]
    labels_df = create_df(LABELS_SCHEMA, enumerate(map(int, labels)))
    obfuscated_df = make_documents_df(
        [f"You are a {word}!" for word in ("zw*x", "z3yx", "gormwick", "g**mwick")]
    )
    assert all(
        row.score > 0.5
        for row in scored(
            train_toxicity(make_documents_df(texts), labels_df), obfuscated_df
        )
    )

    texts = [f"{text} {benign_terms[n % 2]}" for n, text in enumerate(texts)]
    model = train_toxicity(make_documents_df(texts), labels_df)
    results = scored(
        model,
        make_documents_df(
            [f"You are a {word}!" for word in toxic_terms + benign_terms]
        ),
    )
    assert [row.score > 0.5 for row in results] == [True, True, False, False]


def test_term_shared_with_clean_documents_is_scored_by_density(spark):
    labels = [doc_id % 10 == 0 for doc_id in range(1500)]
    texts = [
        make_text_with_terms(n, ["snerdle"] * (5 if is_toxic else n % 4 == 1))
        for n, is_toxic in enumerate(labels)
    ]
    model = train_toxicity(
        make_documents_df(texts),
        create_df(LABELS_SCHEMA, enumerate(map(int, labels[:1200]))),
    )
    assert [
        row.score >= 0.5 for row in scored(model, make_documents_df(texts[1200:]))
    ] == labels[1200:]


def test_handles_known_terms_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_text = make_sentences(1, 90_000) + " snerdle"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (8, "you SNERDLES"),
        (8, "you SNERDLES"),
        (None, "'"),
    ]
    df = create_df("doc_id int, text string", rows)
    df = with_conflicting_columns(df, "label", "toxic", "family")
    labels_df = create_df(LABELS_SCHEMA, [(0, 0), (1, None), (None, 1), (8, 1), (8, 1)])
    results = scored(train_toxicity(df, labels_df, known_terms=["Snerd*"]), df)
    assert [row.score >= 0.5 for row in results] == [False] * 9 + [True] * 2
    assert results[8].terms == ["snerd*"]
    untrained_model = train_toxicity(df.limit(0), labels_df.limit(0))
    assert all(0 < row.score < 0.5 for row in scored(untrained_model, df))
    assert scored(untrained_model, df.limit(0)) == []
