"""PII detection using validated regex patterns, with a skip-chain CRF for everything else.

The CRF labels only candidate words: those containing a digit or an '@', and capitalised ones that aren't common
words. All others are treated as non-PII and serve as context. Skip edges link mentions of the same word, or of the
same number in any format. A name introduced once as "Dr. Okafor" is therefore detected throughout that document, as is
the local form of a phone number or a key that was once assigned to `token`. An email address is also linked to the
names in its local part. Documents are tagged without a shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.corpus import select_texts
from feedloom.llm.pii_examples import with_mentions
from feedloom.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    is_card_number,
    find_pattern_spans,
)
from feedloom.llm.pii_words import (
    KEY_PREFIXES,
    PERSON_VERBS,
    classify_cue,
    extract_names_from_email,
    classify_word,
)
from feedloom.llm.skip_chain import CHAIN, PART, SKIP, Graph, SkipChainField
from feedloom.llm.steps import slice_text_batches

PII_KINDS = (*PATTERN_KINDS, "name", "secret")
LABELS = (None, *PII_KINDS)
MAX_EXAMPLES = 600
MAX_EXAMPLE_CHARS = 2000

_SLICE_BYTES = 1024**2
_FEATURES_PER_NODE = 10
_MIN_KEY_LENGTH = 16
_PERSON_VERBS = frozenset(PERSON_VERBS)
# Numbers match if they share this many trailing digits, regardless of prefix and separators.
_SIMILAR_DIGITS = 7
_MIN_LOCAL_EVIDENCE = 0.4
_STRIP_CHARS = "".join(char for char in string.punctuation if char not in "+(")
_WORD_PATTERN = re.compile(r"\S+")
_HAS_DIGIT_OR_AT = re.compile(r"[0-9@]").search
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS_TO_NINE = str.maketrans(string.digits, "9" * 10)
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _blank_separators(text: str) -> str:
    """Split key-value pairs with spaces and blank out possessives, preserving character offsets."""
    return (
        text.replace("=", " ")
        .replace('":"', '": ')
        .replace("'s ", ",  ")
        .replace("’s ", ",  ")
    )


def _describe_candidate(word: str) -> tuple[str, str, str] | None:
    """Return a word's shape, coarse class and key for matching similar words, or None if it is not a candidate."""
    token = word.strip(_STRIP_CHARS)
    if (
        len(token) >= _MIN_KEY_LENGTH
        and token.startswith(KEY_PREFIXES)
        and "@" not in token
    ):
        return "issued key", "issued key", token
    if token.isalpha() or not _HAS_DIGIT_OR_AT(token):
        token = token.lstrip("(")
        could_be_name = (
            token[:1].isupper()
            and not token.isupper()
            and classify_word(token) != "common"
        )
        return (f"Aa{min(len(token), 4)}", "word", token) if could_be_name else None
    digits = extract_digits(token)
    shape = _LETTERS_PATTERN.sub("a", token).translate(_DIGITS_TO_NINE)
    if "@" in shape and "a" in shape:
        return shape, "address", token.lower()
    if "a" in shape:
        return (
            ("key", "key", token)
            if len(token) >= _MIN_KEY_LENGTH
            else (shape, "code", token.lower())
        )
    return (
        shape,
        "card" if is_card_number(digits) else f"{min(len(digits), 20)} digits",
        digits[-_SIMILAR_DIGITS:],
    )


def _get_preceding_cue(prev2_word: str, prev_word: str) -> str | None:
    """Return the cue class of the two preceding words.

    Only title and phone cues, which can be abbreviations, apply across sentence-ending punctuation.
    """
    cue_class = classify_cue(prev2_word.lower(), prev_word.lower().strip(_STRIP_CHARS))
    return (
        None
        if prev_word.endswith((".", "!", "?")) and cue_class not in ("title", "phone")
        else cue_class
    )


def _could_be_full_name(word: str, next_word: str) -> bool:
    if not (next_word[:1].isupper() and word.istitle() and word.isalpha()):
        return False
    return "common" not in (
        classify_word(word),
        classify_word(next_word.strip(_STRIP_CHARS)),
    )


def _extract_features(
    window: list[str], shape: str, category: str, key: str, vocabulary: set[str]
) -> tuple[str, ...]:
    """Return CRF features for the fourth word of a six-word `window`. Both parts of a full name share its context."""
    prev3_word, prev2_word, prev_word, word, next_word, next2_word = window
    cue = prev_word.lower().strip(_STRIP_CHARS)
    is_word = category == "word"
    is_first_name = _could_be_full_name(word, next_word)
    is_last_name = _could_be_full_name(prev_word, word)
    cue_class = (
        _get_preceding_cue(prev3_word, prev2_word)
        if is_last_name
        else _get_preceding_cue(prev2_word, prev_word)
    )
    last_word, verb = (next_word, next2_word) if is_first_name else (word, next_word)
    first_name = word if is_first_name else prev_word if is_last_name else ""
    return (
        f"shape {shape}",
        f"class {category}",
        f"{is_word} after {cue}",
        f"{is_word} after {prev2_word.lower()} {cue}",
        f"{category} after sign {len(prev_word) != len(cue) and not cue_class}",
        f"{shape} after number {cue[-1:].isdigit()}",
        f"{category} also in lower case {is_word and key.lower() in vocabulary}",
        f"{category} after a cue of {cue_class}",
        f"{category} before a verb of people {last_word[-1].isalpha() and verb.strip(_STRIP_CHARS) in _PERSON_VERBS}",
        f"{category} in a full name whose first half is {classify_word(first_name)}",
    )


def _build_graph(texts: Sequence[str]) -> tuple[Graph, np.ndarray]:
    """Return the CRF graph for `texts` and each node's (document index, word index, first mention node)."""
    features, edges, node_info = [], [], []
    for doc_idx, text in enumerate(texts):
        words, mentions, email_nodes_by_name = (
            ["", "", "", *_blank_separators(text).split(), "", ""],
            {},
            {},
        )
        vocabulary = set(words)
        for pos in [
            pos
            for pos, word in enumerate(words)
            if not (word.islower() and word.isalpha())
        ]:
            if not (candidate := _describe_candidate(words[pos])):
                continue
            node, (_, category, key) = len(node_info), candidate
            features += _extract_features(
                words[pos - 3 : pos + 3], *candidate, vocabulary
            )
            prev_mentions = mentions.setdefault(key, [])
            follows_node = (
                node_info
                and node_info[-1][:2] == (doc_idx, pos - 4)
                and words[pos - 1][-1] not in ".,;:!?"
            )
            if follows_node and prev_mentions[-1:] != [node - 1]:
                edges.append((node - 1, node, CHAIN))
            # Link mention n to mention n / 2 to keep the graph sparse and paths between mentions short.
            if prev_mentions:
                edges.append((prev_mentions[(len(prev_mentions) - 1) // 2], node, SKIP))
            elif category == "address":
                email_nodes_by_name.update(
                    dict.fromkeys(extract_names_from_email(key), node)
                )
            prev_mentions.append(node)
            node_info.append((doc_idx, pos - 3, prev_mentions[0]))
        matched_names = (
            name
            for name in email_nodes_by_name
            if name in mentions and name.lower() not in vocabulary
        )
        edges += [
            (email_nodes_by_name[name], mentions[name][0], PART)
            for name in matched_names
        ]
    feature_hashes = np.fromiter(
        map(crc32, map(str.encode, features)), np.int64, len(features)
    )
    graph = Graph(
        feature_hashes.reshape(-1, _FEATURES_PER_NODE),
        np.array(edges, np.int64).reshape(-1, 3),
    )
    return graph, np.array(node_info, np.int64).reshape(-1, 3)


def _compute_marginals(
    field: SkipChainField, graph: Graph, first_mentions: np.ndarray
) -> np.ndarray:
    """Compute label probabilities, keeping skip edges only where some mention looks like PII without them.

    Otherwise, repeated mentions of a frequent word could reinforce each other and be mislabelled as a name.
    """
    is_non_skip = graph.edges[:, 2] != SKIP
    has_local_evidence = (
        1 - field.marginals(Graph(graph.features, graph.edges[is_non_skip]))[0]
        > _MIN_LOCAL_EVIDENCE
    )
    has_group_evidence = np.isin(
        first_mentions[graph.edges[:, 0]], first_mentions[has_local_evidence]
    )
    return field.marginals(
        Graph(graph.features, graph.edges[is_non_skip | has_group_evidence])
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts, spans = zip(*map(with_mentions, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "text": pa.array(texts, pa.string()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )


def build_distant_supervision_examples(
    docs: DataFrame, count: int = MAX_EXAMPLES
) -> DataFrame:
    """Build examples for `fit` from passages of about `count` hash-sampled documents, labelled by `pii_examples`."""
    sampled_df = select_texts(docs).filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < count
    )
    # Split passages at whitespace where possible, leaving room for the synthetic mentions inserted later.
    passages = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{MAX_EXAMPLE_CHARS * 3 // 4}}}\S{{0,50}}"), 0
    )
    return sampled_df.select(F.explode(passages).alias("text")).mapInArrow(
        _generate_example_batches, f"text string, spans {_SPANS_DDL}"
    )


def fit(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> SkipChainField:
    """Train the CRF on `examples`, which has a `text` column and its PII `spans` (`kind`, `start`, `end`).

    Collects at most `max_examples` texts of up to `max_chars` characters to the driver. Null spans are treated as
    empty, and spans of unknown kinds are ignored. A model trained on no examples detects nothing.
    """
    eligible_df = examples.select("text", "spans").filter(F.length("text") <= max_chars)
    sample = eligible_df.orderBy(F.xxhash64("text"), F.to_json("spans")).take(
        max_examples
    )
    graph, node_info = _build_graph([row.text for row in sample])
    word_labels = []
    for text, spans in sample:
        labels = np.zeros(len(text), np.int64)
        for span in spans or []:
            if span and span.kind in PII_KINDS:
                labels[span.start : span.end] = LABELS.index(span.kind)
        word_labels.append(
            [
                labels[word.start() : word.end()].max()
                for word in _WORD_PATTERN.finditer(_blank_separators(text))
            ]
        )
    labels = np.array(
        [word_labels[doc_idx][word_idx] for doc_idx, word_idx, _ in node_info], np.int64
    )
    return SkipChainField.fit(graph, labels, len(LABELS))


def _build_predicted_spans(
    text: str, predictions: Sequence[Sequence[int]], pattern_spans: list[Span]
) -> list[Span]:
    """Convert (word index, label) pairs to spans, skipping pattern matches and merging adjacent spans of one kind."""
    words = list(_WORD_PATTERN.finditer(_blank_separators(text)))
    is_covered = np.zeros(len(text), bool)
    spans = []
    for _, start, end in pattern_spans:
        is_covered[start:end] = True
    for word_idx, label in predictions:
        word = words[word_idx]
        start = word.end() - len(word[0].lstrip(_STRIP_CHARS))
        end = word.start() + len(word[0].rstrip(_STRIP_CHARS))
        if is_covered[start:end].any():
            continue
        if (
            spans
            and spans[-1][0] == LABELS[label]
            and text[spans[-1][2] : start] in (" ", ") ")
        ):
            start = spans.pop()[1]
        spans.append((LABELS[label], start, end))
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _tag_batches(
    batches: Iterator[pa.RecordBatch],
    field: SkipChainField,
    min_probability: float,
    with_redacted: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        pattern_spans = [find_pattern_spans(text) for text in texts]
        spans = list(pattern_spans)
        graph, node_info = _build_graph(texts)
        marginals = _compute_marginals(field, graph, node_info[:, 2])
        pii_nodes = np.flatnonzero(marginals[1:].max(axis=0) > min_probability)
        predictions = np.column_stack(
            [node_info[pii_nodes, :2], marginals[1:, pii_nodes].argmax(axis=0) + 1]
        ).tolist()
        for doc_idx, rows in groupby(predictions, key=lambda row: row[0]):
            predicted_spans = _build_predicted_spans(
                texts[doc_idx], [row[1:] for row in rows], pattern_spans[doc_idx]
            )
            spans[doc_idx] = sorted(
                pattern_spans[doc_idx] + predicted_spans,
                key=lambda span: (PII_KINDS.index(span[0]), span[1]),
            )
        columns = {
            "doc_id": batch["doc_id"],
            "proven": pa.array(pattern_spans, _SPANS_ARROW_TYPE),
            "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        }
        if with_redacted:
            columns["redacted"] = pa.array(map(_redact, texts, spans), pa.string())
        yield pa.record_batch(columns)


def detect_pii(
    docs: DataFrame,
    field: SkipChainField,
    min_probability: float = 0.5,
    with_redacted: bool = False,
) -> DataFrame:
    """Detect PII and return `doc_id`, `proven` (pattern matches) and `spans` (pattern matches plus CRF predictions).

    Spans are (`kind`, `start`, `end`) in code points, end exclusive, sorted by kind in `PII_KINDS` order and then by
    start. The CRF never overrides a pattern match. `with_redacted` adds a `redacted` column with each span replaced
    by `<kind>`. Produces one output row per input row, including duplicates and rows with a null `doc_id`. Null or
    empty text yields no spans, and long texts are not truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    schema = (
        f"doc_id bigint, proven {_SPANS_DDL}, spans {_SPANS_DDL}"
        + ", redacted string" * with_redacted
    )
    tag_fn = partial(
        _tag_batches,
        field=field,
        min_probability=min_probability,
        with_redacted=with_redacted,
    )
    return select_texts(docs).mapInArrow(tag_fn, schema)
