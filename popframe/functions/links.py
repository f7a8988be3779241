"""Download-link extraction from catalogue pages and response headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON-LD property naming a published file inside a catalogue page.
CONTENT_URL_PATTERN = r'"contentUrl":"([^"]*)"'

# RFC 5987 file-name parameter of a Content-Disposition header.
FILENAME_STAR_PATTERN = r"filename\*=UTF-8''(.*)$"


def extract_content_urls(html: Column | str) -> Column:
    """All ``"contentUrl":"…"`` values of a page, left to right, as written."""
    c = F.col(html) if isinstance(html, str) else html
    return F.regexp_extract_all(c, F.lit(CONTENT_URL_PATTERN), 1)


def unescape_slashes(link: Column | str) -> Column:
    """Undo JSON's optional escaping of '/' as '\\/'."""
    c = F.col(link) if isinstance(link, str) else link
    return F.replace(c, F.lit("\\/"), F.lit("/"))


def disposition_file_name(header: Column | str) -> Column:
    """Decoded ``filename*=UTF-8''…`` of a Content-Disposition header.

    The value runs to the end of the header and is percent-decoded as UTF-8
    with '+' kept as a literal plus sign.  NULL without that parameter or
    when the escapes are malformed.
    """
    c = F.col(header) if isinstance(header, str) else header
    has_param = c.rlike(FILENAME_STAR_PATTERN)
    raw = F.regexp_extract(c, FILENAME_STAR_PATTERN, 1)
    return F.when(has_param, F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))
