"""Client addresses: resolution from forwarding headers, and addresses as binary digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_H = r"[0-9A-Fa-f]{1,4}"
# Eight groups, of which '::' stands for one or more and an IPv4 address for the last two.
IPV6 = "(" + "|".join([
    rf"({_H}:){{7}}{_H}", rf"({_H}:){{6}}{IPV4}",
    *(rf"{f'({_H}:){{{n - 1}}}{_H}' if n else ''}::({_H}(:{_H}){{0,{6 - n}}})?" for n in range(7)), rf"({_H}:){{6}}{_H}::",
    *(rf"{f'({_H}:){{{n - 1}}}{_H}' if n else ''}::({_H}:){{0,{5 - n}}}{IPV4}" for n in range(6)),
]) + ")"
VALID_IP = rf"^({IPV4}|{IPV6})$"


def is_ip(col: Column) -> Column:
    return F.coalesce(col.rlike(VALID_IP), F.lit(False))


def client_ip(x_forwarded_for: Column, x_real_ip: Column, remote_addr: Column) -> Column:
    """First valid of: first X-Forwarded-For entry, X-Real-IP, remote host; else 0.0.0.0."""
    forwarded = F.trim(F.split_part(x_forwarded_for, F.lit(","), F.lit(1)))
    real = F.trim(x_real_ip)
    colon = F.instr(F.reverse(remote_addr), ":")
    host = F.when(colon > 0, F.substring(remote_addr, 1, F.length(remote_addr) - colon)
                  ).otherwise(remote_addr)
    host = F.regexp_replace(host, r"^\[(.*)\]$", "$1")
    return (F.when(is_ip(forwarded), forwarded).when(is_ip(real), real)
            .when(is_ip(host), host).otherwise(F.lit("0.0.0.0")))


def _ipv4_bits(ip: Column) -> Column:
    """Binary digits of the IPv4 address at the end of a text."""
    numbers = F.split(F.regexp_extract(ip, f"{IPV4}$", 0), r"\.")
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.conv(x, 10, 2), 8, "0")), "")


def ipv6_groups(ip: Column) -> Column:
    """The eight groups of an IPv6 address in lower case, without leading zeros."""
    tail, bits = F.regexp_extract(ip, f"{IPV4}$", 0), _ipv4_bits(ip)
    last_groups = F.concat(F.conv(F.substring(bits, 1, 16), 2, 16), F.lit(":"), F.conv(F.substring(bits, 17, 16), 2, 16))
    halves = F.split(F.when(tail == "", ip).otherwise(F.concat(F.left(ip, F.length(ip) - F.length(tail)), last_groups)), "::")
    first, last = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda x: x != "") for i in (0, 1))
    groups = F.concat(first, F.array_repeat(F.lit("0"), 8 - F.size(first) - F.size(last)), last)
    return F.transform(groups, lambda x: F.lower(F.conv(x, 16, 16)))


def address_bits(ip: Column) -> Column:
    """An address as 32 (IPv4) or 128 (IPv6) binary digits, which sort by value; null if it is none.

    An IPv4-mapped IPv6 address is its IPv4 address. Letter case and shortened zeros make no difference.
    """
    ipv6 = F.array_join(F.transform(ipv6_groups(ip), lambda x: F.lpad(F.conv(x, 16, 2), 16, "0")), "")
    mapped = F.startswith(ipv6, F.lit("0" * 80 + "1" * 16))
    return F.when(is_ip(ip), F.when(~F.contains(ip, F.lit(":")), _ipv4_bits(ip)).when(mapped, F.right(ipv6, F.lit(32))).otherwise(ipv6))


def anonymous_ip(ip: Column) -> Column:
    """An address without its last number (IPv4, also after '::ffff:') or with its first three groups only; '' if it is none."""
    ipv4 = ~F.contains(ip, F.lit(":")) | ip.rlike(f"(?i)^::ffff:{IPV4}$")
    network = F.concat(F.array_join(F.slice(ipv6_groups(ip), 1, 3), ":"), F.lit("::"))
    return F.when(is_ip(ip), F.when(ipv4, F.regexp_replace(ip, "[0-9]+$", "0")).otherwise(network)).otherwise(F.lit(""))
