"""Allowing and blocking pages by their URL: by rules on host and path, and by a list of banned URLs.

The list may have billions of entries. Its Bloom filter clears nearly all other pages where they are
read. Only the URLs of possible hits are shuffled, into an exact hash join with the list that removes the filter's
mistakes. Those that are confirmed then go back to their pages, whose other columns stay where they are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redloom.llm.bloom import BlockedBloomFilter, bloom_left_join
from redloom.llm.rows import lower_ascii, pack_rows, project, unpack_rows
from redloom.operators.joins import salted_join
from redloom.session import interim_tables, stored

ALLOW, BLOCK = "allow", "block"

# Query parameters that tell where a visitor came from, and not which page is meant.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]*|gclid|fbclid|msclkid|ref)(=|$)"

# The escapes of letters, digits and "-._~", which mean the same as these characters.
_UNRESERVED_ESCAPE_PATTERN = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, on the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    banned: DataFrame,
    bits_per_url: int = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each row's ``url``.

    The longest rule that fits decides; of equally long ones, the first given. Without one, a page is
    blocked exactly if it is ``listed``: if its ``canonical_url`` is that of some ``url`` in ``banned``.

    A null URL, or one without ``://``, has an empty host and path and is allowed, and in the list it
    bans nothing. Repeated pages each get a verdict, and repeats in the list change nothing. URLs may
    be of any length, and either table may be empty. Columns named like the results are replaced.
    """
    url = F.col("url")
    rows = pack_rows(pages, url=url, host=url_host(url), path=url_path(url))
    rows = bloom_left_join(
        rows,
        listed_urls(pages, banned, bits_per_url).withColumn("listed", F.lit(True)),
        ["url"],
    )
    host = F.col("host")
    path = F.col("path")
    ruling = F.col("ruling")
    listed = F.col("listed").isNotNull()
    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    rulings = [
        F.when(rule.fits(host, path), F.lit([str(rule), rule.verdict]))
        for rule in longest_first
    ]
    by_list = F.array(F.lit(None), F.when(listed, BLOCK).otherwise(ALLOW))
    rows = rows.withColumn("ruling", F.coalesce(*rulings, by_list))
    return unpack_rows(
        rows, host=host, path=path, rule=ruling[0], verdict=ruling[1], listed=listed
    )


def listed_urls(
    pages: DataFrame, banned: DataFrame, bits_per_url: int = 16
) -> DataFrame:
    """Each distinct ``url`` of the pages that means one of the ``banned``. Every URL is made canonical only once."""
    canonical = canonicalize_url(F.col("url"))
    with interim_tables(pages.sparkSession) as store:
        entries = store(project(banned, canonical=canonical).distinct(), "banned-urls")
        # As the output of a generator it is not worked out again for each use in the probe.
        spellings = pages.select(
            "url", F.explode(F.array(canonical)).alias("canonical")
        )
        screen = BlockedBloomFilter.of(entries, "canonical", bits_per_url, store)
        probed = screen.probe(spellings, "canonical", "maybe", store)
        possible = store(probed.filter("maybe").distinct(), "possible-hits")
        return stored(
            salted_join(possible, entries, ["canonical"], hint="shuffle_hash").select(
                "url"
            ),
            "listed-urls",
        )


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs that lead to the same page, or null without a host.

    The scheme, user, default port, ``www.``, fragment and tracking parameters go, as do needless escapes,
    dots and slashes. The other parameters are sorted. The case of path and parameters matters.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    # Everything else that url_decode would change is escaped once more, so that it comes out as it was.
    escaped = F.regexp_replace(
        F.regexp_replace(url_path(url), f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"),
        r"\+",
        "%2B",
    )
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    parameters = F.array_sort(
        F.filter(
            query,
            lambda parameter: (parameter != "")
            & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    page = F.concat(host, F.lit("/"), _remove_dot_segments(F.url_decode(escaped)))
    return F.when(
        url_host(url) != "",
        F.concat_ws("?", page, F.nullif(F.array_join(parameters, "&"), F.lit(""))),
    )


def _remove_dot_segments(path: Column) -> Column:
    """A path without empty and "." segments, in which each ".." has taken the segment before it away."""

    def step_back(after: Column, segment: Column) -> Column:
        is_kept = (segment != "..") & (after["owed"] == 0)
        rest = F.when(is_kept, F.concat_ws("/", segment, after["rest"])).otherwise(
            after["rest"]
        )
        owed = F.greatest(
            after["owed"] + F.when(segment == "..", 1).otherwise(-1), F.lit(0)
        )
        return F.struct(owed.alias("owed"), rest.alias("rest"))

    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    backwards = F.aggregate(
        F.reverse(segments),
        F.expr("struct(0 AS owed, string(NULL) AS rest)"),
        step_back,
    )
    return F.when(path.contains(".."), F.concat_ws("", backwards["rest"])).otherwise(
        F.array_join(segments, "/")
    )
