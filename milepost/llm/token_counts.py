"""Count tokens exactly, in bounded memory regardless of text length, by splicing overlapping chunks.

A tokenizer first splits text into words, left to right, and then encodes each word independently. Once
two chunks start a word at the same offset, away from either chunk's boundary, their tokens agree from
there on. Counts are spliced at such an offset. If the overlap has none, such as inside a very long word,
the overlap is doubled.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from milepost.llm.frames import annotate
from milepost.llm.text import to_python_strings

# A chunk boundary is assumed to affect normalisation and word splitting within this many characters.
_MARGIN = 16
_MAX_REMEMBERED_WORDS = 800_000
_MAX_CACHED_WORD_CHARS = 64


class Chunk(NamedTuple):
    """A tokenized chunk of text. Character offsets and word boundaries are only needed for tokens in an overlap."""

    ids: Sequence[int]
    start_of: Callable[[int], int]
    begins_word: Callable[[int], bool]


class JsonEncoder:
    """Wraps a ``tokenizers`` JSON file, encoding without truncation, padding or added special tokens."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def margin(self) -> int:
        """The base margin plus the length of the longest special token, which a chunk boundary may also split."""
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return _MARGIN + max(
            (len(token.content) for token in special_tokens), default=0
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def ids_of_each(self, words: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = [[] for _ in words]
        for word_idx, token_id in zip(encoded.word_ids, encoded.ids):
            ids[word_idx].append(token_id)
        return ids

    def encode(self, text: str, offset: int) -> Chunk:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Chunk(
            encoded.ids,
            lambda token_idx: offset + encoded.token_to_chars(token_idx)[0],
            lambda token_idx: token_idx > 0
            and encoded.token_to_word(token_idx)
            != encoded.token_to_word(token_idx - 1),
        )


class SentencePieceEncoder:
    """Wraps a SentencePiece model. A word starts at a space that follows a non-space character."""

    margin = _MARGIN

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def ids_of_each(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(words, num_threads=1)

    def encode(self, text: str, offset: int) -> Chunk:
        encoded = self._model.encode(text, return_type="offset_mapping")
        starts = [start for start, _ in encoded["offsets"]]
        return Chunk(
            encoded["ids"],
            lambda token_idx: offset + starts[token_idx],
            lambda token_idx: text.startswith(" ", starts[token_idx])
            and text[starts[token_idx] - 1] != " ",
        )


class CachingEncoder:
    """Caches token ids per distinct word. The tokenizer must drop whitespace and never use context across it."""

    def __init__(self, encoder: JsonEncoder | SentencePieceEncoder):
        self._encoder = encoder
        self._packed_ids: dict[str, bytes] = {}

    @property
    def margin(self) -> int:
        return self._encoder.margin

    def count(self, text: str) -> int:
        if not (words := self._known_words(text)):
            return self._encoder.count(text)
        return len(array("I", b"".join(map(self._packed_ids.get, words))))

    def encode(self, text: str, offset: int) -> Chunk:
        if not (words := self._known_words(text)):
            return self._encoder.encode(text, offset)
        packed_ids = list(map(self._packed_ids.get, words))
        ids = array("I", b"".join(packed_ids))
        byte_offsets, char_offsets = (
            list(accumulate(map(len, parts), initial=0))
            for parts in (packed_ids, words)
        )

        def get_start_offset(token_idx: int) -> int:
            word_idx = bisect_right(byte_offsets, token_idx * ids.itemsize) - 1
            return offset + char_offsets[word_idx] + word_idx

        return Chunk(
            ids,
            get_start_offset,
            lambda token_idx: token_idx > 0
            and get_start_offset(token_idx) != get_start_offset(token_idx - 1),
        )

    def _known_words(self, text: str) -> list[str] | None:
        """Return the text's words after caching their token ids, or None if any is too long to be worth caching."""
        words = text.replace("\n", " ").split(" ")
        if len(self._packed_ids) > _MAX_REMEMBERED_WORDS:
            self._packed_ids.clear()
        if uncached := list(set(words).difference(self._packed_ids)):
            if max(map(len, uncached)) > _MAX_CACHED_WORD_CHARS:
                return None
            self._packed_ids.update(
                zip(
                    uncached,
                    (
                        array("I", ids).tobytes()
                        for ids in self._encoder.ids_of_each(uncached)
                    ),
                )
            )
        return words


Encoder = JsonEncoder | SentencePieceEncoder | CachingEncoder


def load_encoder(path: str) -> Encoder:
    """Load a ``.json`` or ``.model`` tokenizer file on the driver; its content is shipped to the tasks."""
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    file = Path(path)
    if file.suffix not in encoder_classes:
        raise ValueError(f"not a .json or .model tokenizer: {path}")
    return encoder_classes[file.suffix](file.read_bytes())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap: int = 256,
    spaces_separate: bool = False,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` (the same count as tokenizing the whole text) and ``n_chunks``.

    Set ``spaces_separate`` if the tokenizer drops whitespace and never uses context across it. Each task
    then caches token ids per word, which is several times faster.

    A null text is treated as empty and has no tokens. Rows are counted independently, including
    duplicates, with no shuffle. Empty input gives empty output.
    """
    if not 0 < overlap < chunk_chars:
        raise ValueError("need 0 < overlap < chunk_chars")
    encoder = load_encoder(tokenizer_path)
    if spaces_separate:
        encoder = CachingEncoder(encoder)

    def count_batch(column: pa.Array) -> tuple:
        n_tokens, n_chunks = zip(
            *(
                count_tokens_in_chunks(encoder, text, chunk_chars, overlap)
                for text in to_python_strings(column)
            )
        )
        return pc.binary_length(column).fill_null(0), n_tokens, n_chunks

    return annotate(docs, count_batch, "n_bytes long, n_tokens long, n_chunks int")


def count_tokens_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap: int
) -> tuple[int, int]:
    """Return a text's token count and the number of chunks spliced to compute it."""
    if len(text) <= chunk_chars:
        return encoder.count(text), 1
    start, end = 0, chunk_chars
    chunk = encoder.encode(text[:end], 0)
    last_splice_offset = 0
    n_tokens = 0
    n_chunks = 1
    current_overlap = overlap
    while end < len(text):
        next_start = end - current_overlap
        next_chunk = encoder.encode(text[next_start : end + chunk_chars], next_start)
        splice = _find_splice_point(
            chunk,
            next_chunk,
            max(next_start + encoder.margin, last_splice_offset),
            end - encoder.margin,
        )
        if splice is None:
            end = end + current_overlap
            current_overlap = 2 * current_overlap
            chunk = encoder.encode(text[start:end], start)
        else:
            last_splice_offset, n_kept, n_skipped = splice
            n_tokens = n_tokens + n_kept - n_skipped
            n_chunks = n_chunks + 1
            chunk = next_chunk
            start = next_start
            end = end + chunk_chars
            current_overlap = overlap
    return n_tokens + len(chunk.ids), n_chunks


def _find_splice_point(
    left: Chunk, right: Chunk, min_offset: int, max_offset: int
) -> tuple[int, int, int] | None:
    """Find a word both chunks delimit and encode identically; return its offset and first token index in each."""

    def index_complete_words(chunk: Chunk) -> dict[tuple, int]:
        token_bounds = (
            bisect_left(range(len(chunk.ids)), offset, key=chunk.start_of)
            for offset in (min_offset, max_offset)
        )
        return {
            (chunk.start_of(start), chunk.start_of(stop), *chunk.ids[start:stop]): start
            for start, stop in pairwise(filter(chunk.begins_word, range(*token_bounds)))
            if chunk.start_of(start) < chunk.start_of(stop)
        }

    right_words = index_complete_words(right)
    return next(
        (
            (word[0], left_idx, right_words[word])
            for word, left_idx in index_complete_words(left).items()
            if word in right_words
        ),
        None,
    )
