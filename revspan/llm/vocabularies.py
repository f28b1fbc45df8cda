"""Tokenizer loading. Files are read on the driver and broadcast, so executors need no local copies."""

import json
import os
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from revspan.llm.batches import get_string_buffers

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps an array of texts to an array of token id lists.
Encoder = Callable[[pa.Array], pa.LargeListArray]
ID_LIST_TYPE = pa.large_list(pa.uint32())

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
# Texts are split wherever a space follows non-whitespace, so no chunk can contain this delimiter.
_CHUNK_END = "\x00 \x01"


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_tokenizer_version(path: Path | str) -> str:
    """Return a digest of the file's content and the name and version of the library that loads it."""
    library = sentencepiece if Path(path).suffix == ".model" else tokenizers
    return sha256(
        f"{library.__name__} {library.__version__}\n".encode() + Path(path).read_bytes()
    ).hexdigest()


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as byte ranks, or None unless it is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and len(added_tokens) <= 1
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    # Printable bytes represent themselves; the rest are mapped to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    tokens = [
        *map(chr, [*printable, *codepoint_to_byte]),
        *map("".join, model["merges"]),
    ]
    if [model["vocab"].get(token) for token in tokens] != list(range(len(tokens))):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _piece_encoder(model: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), ID_LIST_TYPE
    )


def _json_encoder(definition: str) -> Encoder:
    encode = tokenizers.Tokenizer.from_str(definition).encode
    return lambda texts: pa.array(
        [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
        ID_LIST_TYPE,
    )


def split_before_spaces(texts: pa.Array) -> pa.LargeListArray:
    """Split texts before spaces that follow non-whitespace, where ``SPLIT_PATTERN`` always splits too."""
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_END_BYTE[data[spaces - 1]]]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


def encode_by_parts(parts: pa.LargeListArray, encode: Encoder) -> pa.LargeListArray:
    """Return token ids for texts given as lists of parts, encoding each distinct part only once."""
    dict_encoded = parts.values.dictionary_encode()
    ids_per_part = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.LargeListArray.from_arrays(
        ids_per_part.offsets.take(parts.offsets), ids_per_part.values
    )


def _rank_encoder(
    definition: str, ranks: dict[bytes, int], added: dict[str, int]
) -> Encoder:
    delimiter_id = max([len(ranks), *added.values()]) + 1
    special_tokens = added | {_CHUNK_END: delimiter_id}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode_chunks(chunks: pa.Array) -> pa.LargeListArray:
        try:
            ids = encoding.encode_to_numpy(
                _CHUNK_END.join([*chunks.to_numpy(False), ""]), allowed_special="all"
            )
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex engine fails on a run of about a million similar characters.
            return _json_encoder(definition)(chunks)
        chunk_ends = np.flatnonzero(ids == delimiter_id)
        return pa.LargeListArray.from_arrays(
            np.r_[0, chunk_ends - np.arange(len(chunk_ends))],
            np.delete(ids, chunk_ends),
        )

    return lambda texts: encode_by_parts(split_before_spaces(texts), encode_chunks)


def shipped_encoder(spark: SparkSession, path: Path | str) -> Callable[[], Encoder]:
    """Broadcast a ``.model`` or ``.json`` tokenizer and return an encoder factory to call once per task.

    Token ids match sentencepiece or tokenizers, without adding special tokens, truncating or padding. Plain byte-level
    BPE runs on tiktoken, once per distinct word in a batch, which gives the same ids about ten times faster.
    """
    path = Path(path)
    if path.suffix == ".model":
        factory, args = _piece_encoder, [path.read_bytes()]
    else:
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        ranks = _extract_byte_ranks(json.loads(definition))
        factory, args = (
            (_rank_encoder, [definition, ranks, added_tokens])
            if ranks
            else (_json_encoder, [definition])
        )
    broadcast_args = spark.sparkContext.broadcast(args)
    return lambda: factory(*broadcast_args.value)
