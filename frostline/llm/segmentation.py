"""N-best SentencePiece segmentation and decoding (Nagata, 1994; Kudo, 2018).

A forward Viterbi pass scores every node of the piece lattice. These scores are an exact heuristic for a
backward A* search, which therefore yields complete segmentations best first without exploring dead ends.

Two optimisations reduce the cost. The lattice splits into independent *chunks* wherever a pair of adjacent bytes
occurs in no piece, so the forward pass runs once per distinct chunk. The N best paths differ only in the
N - 1 chunks with the smallest margin over their second-best path, so only those chunks are searched.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from frostline.llm.frames import select_id_and_text, cache_per_worker
from frostline.llm.text import (
    CachedMap,
    to_binary_array,
    iter_bounded_slices,
    split_chunks,
    get_bytes_and_offsets,
)

SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
)
SPACE_MARK = "▁"
PIECE_ID_DTYPE = np.dtype("<i4")
# Scores are fixed-point multiples of this unit, so sums and ties are free of floating-point error.
SCORE_UNIT = 2.0**-16

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_NO_RUNNER_UP = 2**62
_BEST_PATH_TYPE = pa.struct(
    [("ids", pa.binary()), ("score", pa.int64()), ("lead", pa.int64())]
)
_SLICE_BYTES = 2 << 20

# An edge is (score of the best path ending with this edge, start node, packed piece ids).
Edge = tuple[int, int, bytes]


class PieceModel:
    """A SentencePiece vocabulary with byte fallback and no normalisation, so any text can be encoded losslessly.

    A piece's score is its natural log probability. BPE models store ranks instead, which are converted by Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        probe = "A  ﬁ\n "
        normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
        if not normalised.endswith(probe) or not all(
            map(processor.is_byte, self._byte_ids)
        ):
            raise ValueError(
                "the model must have byte fallback and leave text unnormalised"
            )
        self._prefix = normalised.removesuffix(probe)

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any(
                [check(list(range(len(processor)))) for check in special_checks], axis=0
            )
        ).tolist()
        log_probs = np.array(processor.get_score(normal_ids))
        if (log_probs == log_probs.round()).all():
            zipf_weights = 1 / np.arange(1, len(log_probs) + 1)
            log_probs = np.log(zipf_weights / zipf_weights.sum())
        scores = np.rint(log_probs / SCORE_UNIT).astype(np.int64).tolist()
        self._byte_score = min(scores) - round(math.log(256) / SCORE_UNIT)

        piece_texts = [
            piece.replace(SPACE_MARK, " ")
            for piece in processor.id_to_piece(normal_ids)
        ]
        self.pieces = {
            text: (score, _pack_ids([piece_id]))
            for text, score, piece_id in zip(
                piece_texts, scores, normal_ids, strict=True
            )
        }
        self._trie = {
            text[:end]: () for text in piece_texts for end in range(1, len(text))
        } | self.pieces

        surfaces = dict(zip(normal_ids, map(str.encode, piece_texts), strict=True))
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[
            *zip(*{pair for surface in surfaces.values() for pair in pairwise(surface)})
        ] = False
        self._may_cut[:, _CONTINUATION_BYTES] = False
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(processor))],
            pa.binary(),
        )
        self._best_paths = CachedMap(
            lambda chunks: map(self.best_path, chunks),
            _BEST_PATH_TYPE,
            capacity=300_000,
        )

    def fallback(self, character: str) -> tuple[int, bytes]:
        """Return the score and packed ids of a character's byte-fallback encoding."""
        ids = [self._byte_ids[byte] for byte in character.encode()]
        return len(ids) * self._byte_score, _pack_ids(ids)

    def lattice(self, chunks: Sequence[str]) -> list[list[Edge]]:
        """Run the forward Viterbi pass and return the incoming edges at each character boundary, best first."""
        nodes: list[list[Edge]] = [[] for _ in range(sum(map(len, chunks)) + 1)]
        lookup = self._trie.get
        best_score = 0
        chunk_offset = 0
        for chunk in chunks:
            for start, character in enumerate(chunk):
                node, (score, ids) = chunk_offset + start, lookup(
                    character
                ) or self.fallback(character)
                incoming_edges = nodes[node + 1]
                incoming_edges.append((best_score + score, node, ids))
                for end in range(start + 2, len(chunk) + 1):
                    piece = lookup(chunk[start:end])
                    if piece:
                        nodes[chunk_offset + end].append(
                            (best_score + piece[0], node, piece[1])
                        )
                    elif piece is None:
                        break
                incoming_edges.sort(reverse=True)
                best_score = incoming_edges[0][0]
            chunk_offset += len(chunk)
        return nodes

    def best_path(self, chunk: str) -> tuple[bytes, int, int]:
        """Return the Viterbi path's packed ids, score and margin over the second-best path."""
        nodes = self.lattice([chunk])
        node = len(chunk)
        reversed_ids = []
        margin = _NO_RUNNER_UP
        while node:
            edges = nodes[node]
            score, node, ids = edges[0]
            reversed_ids.append(ids)
            if len(edges) > 1:
                margin = min(margin, score - edges[1][0])
        return b"".join(reversed(reversed_ids)), nodes[-1][0][0], margin

    def search(self, chunks: Sequence[str]) -> Iterator[tuple[int, list[bytes]]]:
        """Yield all paths best first using backward A*, as (cost relative to the best path, packed ids per chunk)."""
        nodes, tie_breaker = self.lattice(chunks), count()
        node_to_chunk = [index for index, chunk in enumerate(chunks) for _ in chunk]
        # On equal cost, expand the hypothesis nearest the start first, so ties do not multiply the work.
        heap = [(0, len(nodes) - 1, next(tie_breaker), None)]
        while heap:
            cost, node, _, suffix = heappop(heap)
            for score, start, ids in nodes[node]:
                heappush(
                    heap,
                    (
                        cost + nodes[node][0][0] - score,
                        start,
                        next(tie_breaker),
                        (start, ids, suffix),
                    ),
                )
            if node == 0:
                parts: list[list[bytes]] = [[] for _ in chunks]
                while suffix:
                    start, ids, suffix = suffix
                    parts[node_to_chunk[start]].append(ids)
                yield cost, [b"".join(part) for part in parts]

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Yield (row index, rank, score, packed ids) for the top `n_best` segmentations of each text."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        chunks, text_offsets = split_chunks(prefixed, self._may_cut)
        paths = self._best_paths(chunks)
        data, offsets = get_bytes_and_offsets(paths.field("ids"))
        scores = paths.field("score").to_numpy()
        margins = paths.field("lead").to_numpy()
        for row, (start, end) in enumerate(pairwise(text_offsets.tolist())):
            search_indices = sorted(
                (start + margins[start:end].argsort(stable=True)[: n_best - 1]).tolist()
            )
            bounds = zip(
                [start, *(index + 1 for index in search_indices)],
                [*search_indices, end],
            )
            fixed_parts, best_score = [
                data[offsets[low] : offsets[high]] for low, high in bounds
            ], int(scores[start:end].sum())
            candidates = self.search(
                [chunks[index].as_py() for index in search_indices]
            )
            for rank, (cost, parts) in enumerate(islice(candidates, n_best)):
                ids = b"".join(
                    part for pair in zip(fixed_parts, [*parts, b""]) for part in pair
                )
                yield row, rank, (best_score - cost) * SCORE_UNIT, ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping control pieces and null ids."""
        data, offsets = get_bytes_and_offsets(
            self._surfaces.take(ids.values).fill_null(b"")
        )
        decoded = to_binary_array(data, offsets[ids.offsets.to_numpy()])
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self._prefix), unprefixed, decoded)


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, PIECE_ID_DTYPE).tobytes()


def encode_n_best(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Return the `n_best` most likely segmentations of each full text, or all of them if there are fewer.

    The output columns are `doc_id`, `rank` (0 is the best), `score` (log probability), `ids` and `round_trip`
    (whether the ids decode back to the text). Ties are broken deterministically. A null or empty text has one
    segmentation with no ids. Rows are encoded independently, even with null or duplicate ids, and other columns
    are ignored. `model_file` is read on the driver.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(batch["text"], _SLICE_BYTES)
        ):
            rows, ranks, scores, packed_ids = map(
                list, zip(*get_model().encode(sub_batch["text"], n_best), strict=True)
            )
            data, offsets = get_bytes_and_offsets(pa.array(packed_ids, pa.binary()))
            ids = pa.ListArray.from_arrays(
                (offsets // PIECE_ID_DTYPE.itemsize).astype(np.int32),
                data.view(PIECE_ID_DTYPE),
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(rows),
                    "rank": pa.array(ranks, pa.int32()),
                    "score": scores,
                    "ids": ids,
                    "round_trip": pc.equal(
                        get_model().decode(ids),
                        sub_batch["text"].cast(pa.binary()).take(rows),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(encode, SEGMENTATION_SCHEMA)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add a `text` column decoded from `ids`. Null input gives null, and invalid UTF-8 is replaced with U+FFFD."""
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return get_model().decode(ids)

    return df.withColumn(
        "text",
        F.when(
            F.col("ids").isNotNull(), F.make_valid_utf8(decode("ids").cast("string"))
        ),
    )
