"""Column expressions for parsing URLs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName
from pedalflow.llm.words import ascii_lower

# Common multi-label public suffixes. Pass a complete list if you need exact results.
PUBLIC_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr edu.au github.io gov.au gov.uk net.au org.au org.uk"
).split()


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lower-cased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def bare_host(host: ColumnOrName) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def public_suffix(host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> Column:
    """Return a bare host's longest matching suffix, or else its last label. Empty for an IP."""
    return F.when(_is_ip_address(host), "").otherwise(
        _last_labels(host, suffixes, extra=0)
    )


def registered_domain(
    host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    return F.when(_is_ip_address(host), host).otherwise(
        _last_labels(host, suffixes, extra=1)
    )


def _is_ip_address(host: Column) -> Column:
    return host.rlike(r"^(\[.*\]|[0-9.]+)\z")


def _last_labels(host: Column, suffixes: Collection[str], extra: int) -> Column:
    result = F.substring_index(host, ".", -1 - extra)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_match = F.substring_index(host, ".", -num_labels).isin(
            [suffix for suffix in suffixes if suffix.count(".") + 1 == num_labels]
        )
        result = F.when(
            is_match, F.substring_index(host, ".", -num_labels - extra)
        ).otherwise(result)
    return result
