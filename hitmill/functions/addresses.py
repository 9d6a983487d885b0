"""Integer representations of IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32


def ipv4_number(text: Column) -> Column:
    """Parse a dotted-decimal IPv4 address as an integer, or null if it is malformed."""
    octets = [
        F.split_part(text, F.lit("."), F.lit(n)).try_cast("long") for n in (1, 2, 3, 4)
    ]
    is_valid = text.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}\z") & (F.greatest(*octets) <= 255)
    first, second, third, fourth = octets
    return F.when(is_valid, ((first * 256 + second) * 256 + third) * 256 + fourth)


def parse_cidr_address(cidr: Column) -> Column:
    """Parse the address part of ``a.b.c.d/n`` as an integer, or null if it is malformed."""
    return ipv4_number(F.substring_index(cidr, "/", 1))


def cidr_bits(cidr: Column) -> Column:
    """Return the prefix length ``n`` of ``a.b.c.d/n``, or null unless it is between 0 and 32."""
    prefix_length = F.regexp_extract(cidr, r"^[^/]*/(\d{1,2})\z", 1).try_cast("int")
    return F.when(prefix_length <= ADDRESS_BITS, prefix_length)


def network_prefix(address: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of an address, which identify its CIDR block."""
    return F.call_function("shiftright", address, ADDRESS_BITS - prefix_length)
