"""Column expressions for parsing URLs and matching them against allow and block rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgecast.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CREDENTIALS_OR_PORT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_IP_ADDRESS = r"\A([0-9.]+|\[.*\])\z"
_SUFFIX = rf"(?:(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}|[^.]*+)\z"


class Rule(NamedTuple):
    """Allows or blocks URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the path without query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot from a host."""
    return F.regexp_replace(host, _CREDENTIALS_OR_PORT, "")


def public_suffix(host: Column) -> Column:
    """Return the TLD, a two-label country suffix such as co.uk, or ``ip`` for an IP address."""
    return F.when(host.rlike(_IP_ADDRESS), "ip").otherwise(
        _extract_trailing_labels(host, _SUFFIX)
    )


def registered_domain(host: Column) -> Column:
    """Return the public suffix plus the preceding label. IP addresses are returned unchanged."""
    domain = _extract_trailing_labels(host, rf"(?:[^.]*+\.)?{_SUFFIX}")
    return F.when(host.rlike(_IP_ADDRESS), host).otherwise(domain)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        name = rule.host + rule.path
        match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            match, F.struct(F.lit(len(name)), F.lit(rule.verdict), F.lit(name))
        )

    matches = F.array(*map(match_rule, rules))
    return F.array_max(
        matches.cast("array<struct<length: int, verdict: string, rule: string>>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _extract_trailing_labels(host: Column, pattern: str) -> Column:
    return F.regexp_extract(host, rf"(?:\A|\.)({pattern})", 1)
