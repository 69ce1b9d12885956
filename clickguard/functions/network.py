"""Address checks and network grouping for client addresses stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of input): '$' would also match before a final
# line break.
# One IPv4 octet, 0 to 255, in decimal without a sign.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
# An IPv6 group of one to four hexadecimal digits.
_H = r"[0-9A-Fa-f]{1,4}"
# Full form (eight groups) or compressed with one '::' standing for one or
# more zero groups (at most seven explicit groups in total).
_IPV6 = (
    rf"^(({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:(:{_H}){{1,7}}"
    rf"|::)\z"
)
_FOUR_DECIMALS = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ipv4(ip: Column | str) -> Column:
    """Four decimal numbers 0-255 joined by dots, with nothing around them."""
    return _col(ip).rlike(_IPV4)


def is_ipv6(ip: Column | str) -> Column:
    """Hexadecimal groups, full or compressed with '::', with nothing around them."""
    return _col(ip).rlike(_IPV6)


def is_valid_ip(ip: Column | str) -> Column:
    return is_ipv4(ip) | is_ipv6(ip)


def subnet(ip: Column | str) -> Column:
    """Network of an address: a /24 for dotted decimals, a /48 for colon text.

    Four dot-separated decimal numbers give the first three and '.0/24'.
    Text with at least three colons gives the part before the third colon,
    in lower case, and '::/48'. Anything else is 'other'.
    """
    c = _col(ip)
    v4 = F.concat_ws(
        ".",
        F.regexp_extract(c, _FOUR_DECIMALS, 1),
        F.regexp_extract(c, _FOUR_DECIMALS, 2),
        F.regexp_extract(c, _FOUR_DECIMALS, 3),
    )
    colons = F.length(c) - F.length(F.regexp_replace(c, ":", ""))
    v6 = F.lower(F.substring_index(c, ":", 3))
    return (
        F.when(c.rlike(_FOUR_DECIMALS), F.concat(v4, F.lit(".0/24")))
        .when(colons >= 3, F.concat(v6, F.lit("::/48")))
        .otherwise(F.lit("other"))
    )
