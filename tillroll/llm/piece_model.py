"""A SentencePiece BPE model that encodes with a prefix table instead of iterative merges.

Any contiguous run of tokens in an encoding is the encoding of its own text, and a token sequence is
a valid encoding if and only if every adjacent pair is. Each prefix of a text therefore has exactly
one possible last token: the Aho-Corasick match ending there that is compatible with the last token
of the preceding prefix. Token ids are recovered by backtracking through that table.
"""

import math
import re
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillroll.llm.arrays import to_list_array, lengths_to_offsets

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Per-worker cache limits for encoded chunks and token pair compatibility checks.
REMEMBERED_BYTES = 6 << 20
REMEMBERED_PAIRS = 300_000
NO_MERGE_SCORE = -math.inf
ESCAPED_BYTE = re.compile(f"[{chr(0xDC80)}-{chr(0xDCFF)}]")

# Includes extra spaces, a ligature and a tab to detect unsupported model options.
PROBE_TEXT = (
    " Tokenizers  disagree on unbelievably \N{LATIN SMALL LIGATURE FI}ne\tpoints: 1234 "
)


class PieceModel:
    """Tokenizer for a `.model` file that uses BPE with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [sp.id_to_piece(token) for token in range(sp.get_piece_size())]
        self.unknown = sp.unk_id()
        self.byte_tokens = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.silent = {
            token for token in range(len(self.pieces)) if sp.is_control(token)
        }
        special = {self.unknown, *self.byte_tokens, *self.silent}
        vocab = {
            piece: token
            for token, piece in enumerate(self.pieces)
            if token not in special
        }
        self.scores = {piece: sp.get_score(token) for piece, token in vocab.items()}
        self.alphabet = {piece for piece in vocab if len(piece) == 1}

        surfaces = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for byte, token in enumerate(self.byte_tokens):
            surfaces[token] = bytes([byte])
        for token in (self.unknown, *self.silent):
            surfaces[token] = sp.decode([token]).encode()
        self.surfaces = pa.array(surfaces)

        self.automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            self.automaton.add_word(piece, (token, len(piece)))
        self.automaton.make_automaton()
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, vocab)), np.uint8)
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self.may_cut[:, 0x80:0xC0] = False

        self._histories, self._compatible = {}, {}
        self._memory = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        if self.encode(pa.array([PROBE_TEXT])).to_pylist() != [sp.encode(PROBE_TEXT)]:
            raise ValueError(f"{model_file} is not plain BPE with byte fallback")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, without BOS or EOS. Null or empty text gives an empty list."""
        texts = texts.fill_null("").cast(pa.string())
        escaped = pc.replace_substring(
            pc.binary_join_element_wise("", texts, " "), " ", SPACE
        )
        chunks, text_offsets = self._chunks(
            pc.if_else(pc.equal(texts, ""), "", escaped)
        )
        encoded_chunks = self._encode_chunks(chunks)
        return to_list_array(
            encoded_chunks.offsets.to_numpy()[text_offsets], encoded_chunks.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.pieces)), flat_ids, self.unknown
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self.surfaces.take(flat_ids)), b""
        )
        texts = []
        for text_bytes, tokens in zip(
            joined.to_pylist(), np.split(flat_ids, offsets[1:-1])
        ):
            first_piece = next(
                (self.pieces[t] for t in tokens if t not in self.silent), ""
            )
            texts.append(_decode_utf8(text_bytes[first_piece.startswith(SPACE) :]))
        return pa.array(texts, pa.string())

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every character boundary that no piece can span.

        Returns the chunks and the offset of each text's first chunk.
        """
        _, offsets_buffer, data_buffer = texts.buffers()
        text_starts = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), data_buffer
        )
        return chunks, np.searchsorted(offsets, text_starts)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, encoding only the cache misses."""
        cached_chunks, cached_ids = self._memory
        dict_array = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        new_ids = map(
            self._encode, np.asarray(dict_array.dictionary[len(cached_chunks) :])
        )
        ids = pa.concat_arrays([cached_ids, pa.array(new_ids, cached_ids.type)])
        # The most frequent chunks tend to appear first, so evict the newest entries.
        is_full = dict_array.dictionary.nbytes + ids.nbytes > REMEMBERED_BYTES
        n_retained = len(ids) * 2 // 3 if is_full else len(ids)
        self._memory = dict_array.dictionary[:n_retained], ids[:n_retained]
        if len(self._compatible) > REMEMBERED_PAIRS:
            self._compatible.clear()
        return ids.take(dict_array.indices[len(cached_chunks) :])

    def _encode(self, chunk: str) -> list[int]:
        """Encode one chunk, falling back to byte tokens for out-of-vocabulary characters."""
        if self.alphabet.issuperset(chunk):
            return self._by_prefix_table(chunk)
        ids = []
        for in_vocab, characters in groupby(chunk, self.alphabet.__contains__):
            segment = "".join(characters)
            byte_ids = (self.byte_tokens[byte] for byte in segment.encode())
            ids.extend(self._by_prefix_table(segment) if in_vocab else byte_ids)
        return ids

    def _by_prefix_table(self, text: str) -> list[int]:
        pair_cache = self._compatible
        sentinel = len(self.pieces)
        # last_token[i] is the last token of the prefix ending at character i, and last_token[-1]
        # is a sentinel for the empty prefix.
        last_token = [None] * len(text) + [sentinel]
        for end, (token, length) in self.automaton.iter(text):
            if last_token[end] is None:
                prev_token = last_token[end - length]
                is_compatible = pair_cache.get(
                    pair_key := prev_token * sentinel + token
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._may_follow(
                        prev_token, token
                    )
                if is_compatible:
                    last_token[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= len(self.pieces[last_token[end]])
        return ids[::-1]

    def _may_follow(self, before: int, token: int) -> bool:
        """Check whether BPE encodes the two concatenated pieces as exactly these two tokens.

        Each piece's merges are replayed in score order, with ties going to the left piece. The pair
        is rejected as soon as a merge across the boundary would take priority.
        """
        right = self._history(token)
        if not right or before == len(self.pieces):
            return bool(right)
        left, i, j = self._history(before), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = left[i], right[j]
            boundary_score = self.scores.get(tail + head, NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as (first symbol, last symbol, next merge score) states.

        The history is empty if merging the piece's characters does not produce the piece.
        """
        if token not in self._histories:
            symbols = list(self.pieces[token])
            states = []
            best_score = None
            while best_score != NO_MERGE_SCORE:
                scores = [
                    self.scores.get(a + b, NO_MERGE_SCORE) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=NO_MERGE_SCORE)
                states.append((symbols[0], symbols[-1], best_score))
                if best_score != NO_MERGE_SCORE:
                    i = scores.index(best_score)
                    symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[token] = states if len(symbols) == 1 else []
        return self._histories[token]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)
