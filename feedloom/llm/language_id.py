"""Language identification by Ziv-Merhav cross-parsing.

A sample of each language's labeled text is indexed by a suffix automaton, which accepts its substrings. Each
document is greedily split into the longest phrases that the automaton accepts. The phrase count, normalized
by the sample size, estimates the cross entropy, and the language with the lowest estimate is predicted.

Automata are built on the executors, one per language, and broadcast, so documents are parsed without a shuffle.
"""

import heapq
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedloom.llm.corpus import select_texts
from feedloom.llm.steps import slice_text_batches
from feedloom.operators.frames import materialize_and_measure
from feedloom.operators.keyed import top_n_per_key

UNDETERMINED = "und"
SAMPLE_BYTES = 64 * 1024
MAX_MODEL_BYTES = 256 * 1024**2

# Texts are sampled and parsed in fixed-size passages so that parsing can be vectorized across them.
_PASSAGE_BYTES = 256
_WARMUP_BYTES = 96
_SLICE_BYTES = 4 * 1024**2
_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

# One tuple per language: name, sample size in bytes, and automaton transitions (state, byte, next state) as int32.
LanguageModel = list[tuple[str, int, bytes]]


def normalize(text: str) -> bytes:
    """Lowercase the text and join its words with single spaces, treating ASCII non-letters as separators.

    Returns empty bytes if the text has no letters.
    """
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split())


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the text's suffix automaton as (state, byte, next state) rows.

    The paths from state 0 spell exactly the substrings of the text.
    """
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            # The target also represents longer strings that don't end here, so move the shorter ones to a clone.
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte], state = clone, suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
    rows = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class _GreedyParser:
    """Greedy parser that does one transition table lookup per byte. Zero bytes are padding and never start a phrase.

    Each table entry encodes a state as twice its row offset, plus 1 if the byte started a new phrase.
    """

    def __init__(self, automaton: np.ndarray):
        states, input_bytes, targets = automaton.T
        alphabet = np.unique(input_bytes)
        symbols = self._symbols = np.ones(256, np.int32)
        symbols[0], symbols[alphabet] = 0, 2 + np.arange(len(alphabet))
        num_symbols = len(alphabet) + 2
        dead_state = targets.max() + 1
        self.start = 2 * num_symbols * dead_state
        restart_row = np.full(num_symbols, self.start + 1, np.int32)
        restart_row[0], restart_row[symbols[input_bytes[states == 0]]] = (
            0,
            2 * num_symbols * targets[states == 0] + 1,
        )
        self._table = np.tile(restart_row, dead_state + 1)
        self._table[states * num_symbols + symbols[input_bytes]] = (
            2 * num_symbols * targets
        )

    def parse_all(
        self, states: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all passages (columns) in lockstep and return the final encoded state and phrase count of each."""
        phrase_counts = np.zeros_like(states)
        for next_bytes in passages:
            states = self._table.take((states >> 1) + self._symbols.take(next_bytes))
            phrase_counts += states & 1
        return states, phrase_counts

    def parse_one(self, state: int, passage: np.ndarray) -> tuple[int, int]:
        """Scalar version of `parse_all` for a single passage, where array operations would be slower."""
        table, phrase_count = memoryview(self._table), 0
        for symbol in self._symbols.take(passage).tolist():
            state = table[(state >> 1) + symbol]
            phrase_count += state & 1
        return state, phrase_count


def _count_phrases_per_passage(
    parser: _GreedyParser, passages: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Count the phrases that start in each passage. A continuation passage resumes the previous passage's last match.

    Greedy parses from different offsets converge quickly, so parsing the tail of the previous passage nearly always
    predicts a passage's start state. The few mispredicted passages are reparsed sequentially.
    """
    start_states = np.full(len(is_continuation), parser.start, np.int32)
    predicted_states, _ = parser.parse_all(start_states, passages[-_WARMUP_BYTES:])
    start_states = np.where(is_continuation, np.roll(predicted_states, 1), start_states)
    end_states, phrase_counts = parser.parse_all(start_states, passages)
    for i in np.flatnonzero(
        is_continuation & (start_states != np.roll(end_states, 1))
    ).tolist():
        while (
            i < len(is_continuation)
            and is_continuation[i]
            and start_states[i] != end_states[i - 1]
        ):
            start_states[i] = end_states[i - 1]
            end_states[i], phrase_counts[i] = parser.parse_one(
                int(start_states[i]), passages[:, i]
            )
            i += 1
    return phrase_counts


def count_phrases(automata: Sequence[np.ndarray], texts: Sequence[bytes]) -> np.ndarray:
    """Count the greedy longest-match phrases of each text (row) under each automaton (column).

    A byte outside the automaton's alphabet counts as its own phrase.
    """
    passage_counts = [-(-len(text) // _PASSAGE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * _PASSAGE_BYTES, b"\0")
        for text, count in zip(texts, passage_counts)
    )
    passages = np.frombuffer(padded, np.uint8).reshape(-1, _PASSAGE_BYTES).T.copy()
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    is_continuation = np.diff(text_indices, prepend=-1) == 0
    phrase_counts = (
        _count_phrases_per_passage(_GreedyParser(automaton), passages, is_continuation)
        for automaton in automata
    )
    return np.column_stack(
        [np.bincount(text_indices, column, len(texts)) for column in phrase_counts]
    )


def _sample_passages(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's `count` distinct passages with the smallest hashes per language (bottom-k sampling).

    The union across partitions contains the sample for the whole corpus.
    """
    samples = defaultdict(set)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for lang, text in zip(
            batch["lang"].to_pylist(), map(normalize, batch["text"].to_pylist())
        ):
            samples[lang].update(
                text[offset : offset + _PASSAGE_BYTES]
                for offset in range(0, len(text), _PASSAGE_BYTES)
            )
        samples.update(
            {
                lang: set(heapq.nsmallest(count, passages, xxh3_64_intdigest))
                for lang, passages in samples.items()
            }
        )
    rows = [
        (lang, passage, xxh3_64_intdigest(passage) >> 1)
        for lang, passages in samples.items()
        for passage in passages
    ]
    if rows:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], ["lang", "passage", "hash"]
        )


def _build_sample_automaton(passages: pa.Table) -> pa.Table:
    sample = b"\n".join(passages.sort_by("rank")["passage"].to_pylist())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "sample_bytes": [len(sample)],
            "automaton": [build_suffix_automaton(sample).tobytes()],
        }
    )


def fit(
    labeled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on `labeled_docs` (`lang`, `text`), using about `sample_bytes` of text per language.

    The sample is drawn uniformly from each language's distinct passages, so it is independent of duplicates,
    row order and partitioning. Rows with a null language or no letters are ignored. An automaton takes up to
    36 bytes per sample byte. Raises ValueError if the total size of the automata exceeds `max_model_bytes`.
    """
    passages_per_lang = max(sample_bytes // _PASSAGE_BYTES, 1)
    candidates = (
        labeled_docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            partial(_sample_passages, count=passages_per_lang),
            "lang string, passage binary, hash bigint",
        )
        .distinct()
    )
    automata, metrics = materialize_and_measure(
        top_n_per_key(candidates, ["lang"], ["hash", "passage"], passages_per_lang)
        .groupBy("lang")
        .applyInArrow(
            _build_sample_automaton,
            "lang string, sample_bytes bigint, automaton binary",
        ),
        bytes=F.sum(F.length("automaton")),
    )
    if (metrics["bytes"] or 0) > max_model_bytes:
        raise ValueError(
            f"The automata take {metrics['bytes']} bytes; use fewer languages or smaller samples."
        )
    return sorted(
        (lang, size, bytes(automaton)) for lang, size, automaton in automata.collect()
    )


def _compute_code_lengths(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Return the code length in bits of each text (row) in each language (column), at one sample offset per phrase."""
    automata = [
        np.frombuffer(automaton, np.int32).reshape(-1, 3) for _, _, automaton in model
    ]
    return count_phrases(automata, texts) * np.log2(
        [sample_bytes + 256 for _, sample_bytes, _ in model]
    )


def _identify_language_batches(
    batches: Iterator[pa.RecordBatch], shared_model: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = shared_model.value
    languages = np.array([lang for lang, _, _ in model], object)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = [normalize(text) for text in batch["text"].to_pylist()]
        lengths = np.array([len(text) for text in texts])
        bits_per_byte = (
            _compute_code_lengths(texts, model) / np.maximum(lengths, 1)[:, None]
        )
        min_bits_per_byte = bits_per_byte.min(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(
                    np.where(
                        lengths > 0,
                        languages[bits_per_byte.argmin(axis=1)],
                        UNDETERMINED,
                    ),
                    pa.string(),
                ),
                "score": (lengths > 0)
                / np.exp2(min_bits_per_byte[:, None] - bits_per_byte).sum(axis=1),
                "bits_per_byte": pa.array(min_bits_per_byte, mask=lengths == 0),
            }
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    The score is the predicted language's per-byte likelihood, normalized over all languages. It doesn't grow with
    text length, so a single threshold can filter out mixed-language texts and unknown languages, whose scores
    approach 1 / the number of languages.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model is empty. Ties are
    broken by language name in ascending order. Each input row produces one output row, including duplicates and rows
    with a null id, and long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    if not model:
        return texts.selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "CAST(NULL AS double) AS bits_per_byte",
        )
    return texts.mapInArrow(
        partial(
            _identify_language_batches,
            shared_model=docs.sparkSession.sparkContext.broadcast(model),
        ),
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )
