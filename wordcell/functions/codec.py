"""Byte codecs for cell values, written as native expressions.

Cell values are bytes: text is UTF-8 and integers are 4-byte big-endian two's
complement, so -1 is FFFFFFFF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_text(c: Column | str) -> Column:
    """UTF-8 bytes of a string; NULL stays NULL."""
    return _col(c).cast("binary")


def decode_text(c: Column | str) -> Column:
    """The bytes read as UTF-8 text; NULL stays NULL."""
    return _col(c).cast("string")


def encode_int32(c: Column | str) -> Column:
    """4-byte big-endian two's complement encoding of an INT column."""
    low32 = _col(c).cast("bigint").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.unhex(F.lpad(F.hex(low32), 8, "0"))


def decode_int32(c: Column | str) -> Column:
    """A 4-byte big-endian value read as a signed INT; any other length gives NULL."""
    v = _col(c)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))
