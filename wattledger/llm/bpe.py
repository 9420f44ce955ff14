"""Byte-level BPE with no merge loop: a backtracking encoder (van Antwerpen and Neubeck, 2024) and a table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that the pair
is the encoding of its own text. The encoder therefore greedily takes the longest token compatible with the previous one
and backtracks when there is none. No match is tried twice, so the running time is linear in the text length.
"""

import json
import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wattledger.llm.arrays import flatten_list_array, lengths_to_offsets, batch_segments
from wattledger.llm.inputs import configure_session
from wattledger.llm.segments import CachedSegmentEncoder
from wattledger.llm.words import text_bytes

# Vocabulary files map printable bytes to their Latin-1 characters, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_PAIR_TABLE_SIZE = 2**17
_IDS_PER_BATCH = 2**18


class BacktrackingEncoder:
    """Encodes words using the vocabulary and merges from a tokenizer file."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merge_ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        merges_by_token = {
            vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b])
            for rank, (a, b) in enumerate(pairs)
        }
        if len(merges_by_token) < len(pairs):
            raise ValueError(
                "Two merges give the same token, which the backtracking encoder cannot follow."
            )
        # A full pair compatibility table would have billions of entries, so compute them lazily and cache them.
        self._compatible = lru_cache(_PAIR_TABLE_SIZE)(
            partial(_is_compatible_pair, merge_ranks, merges_by_token)
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._split_pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str

        reachable = {token for text, token in vocabulary.items() if len(text) == 1}
        for token, (rank, left, right) in merges_by_token.items():
            if (
                left in reachable
                and right in reachable
                and _is_compatible_pair(merge_ranks, merges_by_token, left, right, rank)
            ):
                reachable.add(token)
        self._matcher = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in reachable:
                self._matcher.add_word(text, (token, len(text)))
        self._matcher.make_automaton()

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Return the token ids of each segment, matching added tokens first and pre-tokenizing the remaining text."""
        encoded = []
        for segment in segments:
            encoded.append(ids := [])
            for part in self._split_added(segment):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for piece, _ in self._split_pieces(part):
                        ids += self._encode_piece(piece)
        return encoded

    def _encode_piece(self, piece: str) -> list[int]:
        # Candidate matches by start position, longest last. Each is tried once, so dead ends are not searched again.
        candidates = [[] for _ in piece]
        for end_index, match in self._matcher.iter(piece):
            candidates[end_index + 1 - match[1]].append(match)
        tokens = []
        starts = []
        position = 0
        end = len(piece)
        is_compatible = self._compatible
        while position < end:
            if candidates[position]:
                token, size = candidates[position].pop()
                if not tokens or is_compatible(tokens[-1], token):
                    tokens.append(token)
                    starts.append(position)
                    position += size
            else:
                tokens.pop()
                position = starts.pop()
        return tokens


def _is_compatible_pair(
    merge_times: dict, births: dict, left: int, right: int, until: float = float("inf")
) -> bool:
    """Return whether no merge ranked before ``until`` crosses the boundary between two tokens as they are built.

    ``merge_times`` maps each pair to its merge rank, and ``births`` maps each merged token to ``(rank, left, right)``.
    The tokens' merges are undone in reverse rank order to visit every pair that was ever adjacent at the boundary.
    """
    while merge_times.get((left, right), until) >= until:
        left_rank, _, left_suffix = births.get(left, (-1, left, left))
        right_rank, right_prefix, _ = births.get(right, (-1, right, right))
        if left_rank > right_rank:
            left, until = left_suffix, left_rank
        elif right_rank >= 0:
            # A merge is applied left to right, so at equal rank the boundary pair merges before the right token does.
            right, until = right_prefix, right_rank + 1
        else:
            return True
    return False


def _spellings(spec: dict) -> pa.Array:
    """Build a contiguous lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    bytes_by_id = {
        token: text.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
        for text, token in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _encode(shared: Broadcast, texts: pa.Array) -> pa.ListArray:
    # Workers reuse broadcast values across tasks, so cache the encoder on the broadcast value.
    if "memo" not in (worker_cache := shared.value):
        worker_cache["memo"] = CachedSegmentEncoder(
            BacktrackingEncoder(json.loads(worker_cache["json"])).encode_segments
        )
    return worker_cache["memo"].encode(texts)


def _decode(decode_table: Broadcast, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(decode_table.value) - 1
    decoded = []
    for batch_slice in batch_segments(
        id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
    ):
        lengths, tokens = flatten_list_array(id_lists[batch_slice])
        tokens = np.where(
            (tokens >= 0) & (tokens < unknown_id), tokens, unknown_id
        ).astype(np.int32)
        data, token_offsets = text_bytes(decode_table.value.take(tokens))
        texts = np.split(data, token_offsets[lengths_to_offsets(lengths)[1:-1]])
        decoded.append(
            pa.array(
                [text.tobytes().decode(errors="replace") for text in texts], pa.string()
            )
        )
    return pa.concat_arrays(decoded)


class BytePairCodec:
    """Column functions built from a byte-level BPE tokenizer's JSON. Results match the ``tokenizers`` library."""

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += [spec["model"].get(option) for option in options]
        unsupported += [
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (spec["model"]["type"], pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported):
            raise ValueError(
                "Only plain byte-level BPE is supported: no normalizer, prefixes, suffixes or dropout."
            )
        sc = configure_session(spark).sparkContext
        self._encoder = sc.broadcast({"json": tokenizer_json})
        self._spellings = sc.broadcast(_spellings(spec))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without adding special tokens. Null or empty text yields an empty array."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _encode(self._encoder, texts)

        # Mark the UDF as nondeterministic so that the optimizer does not duplicate the call across expressions.
        return encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. Null arrays, null ids and unknown ids yield empty text; invalid UTF-8 becomes U+FFFD."""

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return _decode(self._spellings, id_lists)

        return decode.asNondeterministic()(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text. Separate UDFs would need two workers per task."""

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = _encode(self._encoder, texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(self._spellings, ids)], ["ids", "decoded"]
            )

        return round_trip.asNondeterministic()(text)


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``ids`` by encoding ``text``. Keeps all rows, including duplicates, and does not shuffle."""
    return docs.withColumn("ids", codec.encode("text"))


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. Keeps all rows, including duplicates, and does not shuffle."""
    return df.withColumn("decoded", codec.decode("ids"))
