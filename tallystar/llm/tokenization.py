"""Encode a corpus to token ids and decode it back to text, without a shuffle.

Each text's ids are packed as little-endian unsigned 32-bit integers, which a training job can memory-map directly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import to_binary_array, get_bytes_and_offsets, flatten
from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.tasks import apply_text_udf, share

ID_TYPE = "<u4"
ID_BYTES = 4


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the packed ``token_ids`` and their count ``n_tokens``.

    Null or empty text produces no tokens. Special token strings in the text are encoded as special tokens, but none
    are added automatically. Each row is encoded independently, including duplicates. Empty input returns an empty
    result. Existing ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten(broadcast_codec.value.encode(texts))
        return to_binary_array(ids.astype(ID_TYPE, copy=False), offsets).cast(
            pa.binary()
        )

    encoded = docs.withColumn("token_ids", apply_text_udf(encode, "text", "binary"))
    return encoded.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_BYTES).cast("long")
    )


def decode_texts(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the packed ``token_ids`` into ``text``, including special tokens.

    Null ``token_ids`` decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode(packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        if (offsets % ID_BYTES).any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        return broadcast_codec.value.decode(data.view(ID_TYPE), offsets // ID_BYTES)

    return encoded.withColumn("text", apply_text_udf(decode, "token_ids", "string"))
