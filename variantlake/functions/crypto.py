"""Keyed hashing (HMAC, RFC 2104) and deterministic encryption (AES-SIV, RFC 5297) as Spark expressions.

Both use Spark's built-in SHA-256 and AES functions, so IDs never leave the JVM. Keys are passed as
columns, never as literals, which would be exposed in every query plan and event log.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    array,
    array_join,
    col,
    concat,
    conv,
    explode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from variantlake.functions.text import ColumnOrName, column, let

AES_BLOCK_BYTES = 16
_SHA256_BLOCK_BYTES = 64
# SIV clears two bits of the tag before using it as a counter.
_COUNTER_MASK = 0x7FFFFFFF_7FFFFFFF


def _bytes_to_long(data: Column) -> Column:
    """Convert eight bytes to a 64-bit integer."""
    return conv(F.hex(data), 16, -10).cast("bigint")


def _long_to_hex(number: Column) -> Column:
    return lpad(F.hex(number), 16, "0")


def _xor(left: Column, right: Column) -> Column:
    """XOR two byte strings of equal length, eight bytes at a time."""

    def xor_words(a: Column, b: Column) -> Column:
        value = (
            conv(a, 16, -10).cast("bigint").bitwiseXOR(conv(b, 16, -10).cast("bigint"))
        )
        return lpad(F.hex(value), length(a), "0")

    words = [
        regexp_extract_all(F.hex(data), lit(".{1,16}"), 0) for data in (left, right)
    ]
    return unhex(array_join(zip_with(*words, xor_words), ""))


def derive_hmac_key(secret: ColumnOrName) -> Column:
    """Derive the inner and outer padded keys from a secret. Compute this once per key, before joining to the data."""
    key = column(secret).cast("binary")
    key = when(length(key) > _SHA256_BLOCK_BYTES, unhex(sha2(key, 256))).otherwise(key)
    block = substring(
        concat(key, lit(bytes(_SHA256_BLOCK_BYTES))), 1, _SHA256_BLOCK_BYTES
    )
    return struct(
        _xor(block, lit(b"\x36" * _SHA256_BLOCK_BYTES)).alias("inner"),
        _xor(block, lit(b"\x5c" * _SHA256_BLOCK_BYTES)).alias("outer"),
    )


def hmac_sha256(key: Column, message: ColumnOrName) -> Column:
    """Return the HMAC of a message as 64 lowercase hex digits, using a key from `derive_hmac_key`."""
    inner = unhex(sha2(concat(key["inner"], column(message).cast("binary")), 256))
    return sha2(concat(key["outer"], inner), 256)


def _gf128_double(block: Column) -> Column:
    """Multiply a block by two in GF(2^128)."""
    high = _bytes_to_long(substring(block, 1, 8))
    low = _bytes_to_long(substring(block, 9, 8))
    new_high = shiftleft(high, 1).bitwiseOR(shiftrightunsigned(low, 63))
    new_low = shiftleft(low, 1).bitwiseXOR(when(high < 0, 0x87).otherwise(0))
    return unhex(concat(_long_to_hex(new_high), _long_to_hex(new_low)))


def _pad(data: Column) -> Column:
    """Append a 1 bit, then zero-pad to the block boundary."""
    padding = lit(b"\x80" + bytes(AES_BLOCK_BYTES - 1))
    return concat(
        data, substring(padding, 1, AES_BLOCK_BYTES - length(data) % AES_BLOCK_BYTES)
    )


def _xor_end(data: Column, block: Column) -> Column:
    head = substring(data, 1, length(data) - AES_BLOCK_BYTES)
    last = substring(data, -AES_BLOCK_BYTES, AES_BLOCK_BYTES)
    return concat(head, _xor(last, block))


def _cbc_mac(key: Column, blocks: Column) -> Column:
    # Spark always adds padding, so the MAC is the second-to-last block.
    ciphertext = aes_encrypt(
        blocks, key, lit("CBC"), lit("PKCS"), lit(bytes(AES_BLOCK_BYTES))
    )
    return substring(ciphertext, -2 * AES_BLOCK_BYTES, AES_BLOCK_BYTES)


def _cmac(key: Column, data: Column) -> Column:
    is_block_aligned = (length(data) > 0) & (length(data) % AES_BLOCK_BYTES == 0)
    mask = when(is_block_aligned, key["whole_mask"]).otherwise(key["padded_mask"])
    return _cbc_mac(
        key["mac_key"],
        _xor_end(when(is_block_aligned, data).otherwise(_pad(data)), mask),
    )


def with_siv_key(
    keys_df: DataFrame, key_bytes: Column, associated_data: bytes = b""
) -> DataFrame:
    """Add `siv_key`, the message-independent AES-SIV key material derived from a 32-, 48- or 64-byte key."""
    half_length = shiftright(length(key_bytes), 1)
    mac_key = substring(key_bytes, 1, half_length)
    stream_key = substr(key_bytes, half_length + 1)
    keys_df = keys_df.withColumn(
        "siv_key", struct(mac_key.alias("mac_key"), stream_key.alias("stream_key"))
    )
    for name, mask in _derive_masks(associated_data).items():
        # The explode stops the optimiser from inlining each mask everywhere the next mask references it.
        keys_df = keys_df.withColumn(
            "siv_key", explode(array(col("siv_key").withField(name, mask)))
        )
    return keys_df


@cache
def _derive_masks(associated_data: bytes) -> dict[str, Column]:
    """Derive the CMAC masks for complete and padded final blocks, and the SIV masks for long and short messages.

    Each mask depends on the preceding ones.
    """
    key = col("siv_key")
    zero_block = lit(bytes(AES_BLOCK_BYTES))
    return {
        "whole_mask": let(_cbc_mac(key["mac_key"], zero_block), _gf128_double),
        "padded_mask": _gf128_double(key["whole_mask"]),
        "long_mask": _xor(
            let(_cmac(key, zero_block), _gf128_double), _cmac(key, lit(associated_data))
        ),
        "short_mask": _gf128_double(key["long_mask"]),
    }


def _compute_siv_tag(key: Column, message: Column) -> Column:
    is_long = length(message) >= AES_BLOCK_BYTES
    mask = when(is_long, key["long_mask"]).otherwise(key["short_mask"])
    masked = _xor_end(when(is_long, message).otherwise(_pad(message)), mask)
    return let(masked, lambda data: _cmac(key, data))


def _apply_aes_ctr(key: Column, tag: Column, data: Column) -> Column:
    """Apply AES-CTR with the counter initialised from the tag. The same operation encrypts and decrypts."""
    initial_counter = _bytes_to_long(substring(tag, 9, 8)).bitwiseAND(_COUNTER_MASK)
    counters = transform(
        sequence(initial_counter, initial_counter + shiftright(length(data), 4)),
        lambda counter: concat(F.hex(substring(tag, 1, 8)), _long_to_hex(counter)),
    )
    keystream = aes_encrypt(
        unhex(array_join(counters, "")), key["stream_key"], lit("ECB"), lit("PKCS")
    )
    return _xor(data, substring(keystream, 1, length(data)))


@cache
def siv_encrypt(name: str) -> Column:
    """Deterministically encrypt a column with `siv_key`, returning a 16-byte tag followed by the ciphertext."""
    key = col("siv_key")
    message = col(name).cast("binary")
    return let(
        _compute_siv_tag(key, message),
        lambda tag: concat(tag, _apply_aes_ctr(key, tag, message)),
    )


@cache
def siv_decrypt(name: str) -> Column:
    """Decrypt a column produced by `siv_encrypt`; return null if it was altered or `siv_key` is the wrong key."""
    key = col("siv_key")
    tag = substring(name, 1, AES_BLOCK_BYTES)
    message = _apply_aes_ctr(key, tag, substr(name, lit(AES_BLOCK_BYTES + 1)))
    return when(
        length(name) >= AES_BLOCK_BYTES,
        let(
            message,
            lambda plaintext: when(_compute_siv_tag(key, plaintext) == tag, plaintext),
        ),
    )
