"""Keys and flags derived from manually entered text. Matching is exact unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyield.functions import ColumnOrName, as_column

CONTENT_ID_LENGTH = 7


def is_dkim(message: ColumnOrName = "message", token: str = "dkim") -> Column:
    """Check whether the message contains the DKIM segment token, ignoring case. False for null."""
    return F.coalesce(as_column(message).rlike(rf"(?iu)\Q{token}\E"), F.lit(False))


def content_id(reporting_content_id: ColumnOrName = "reporting_content_id") -> Column:
    """Extract the content id used in the send log from a reporting content id."""
    return F.substring(reporting_content_id, 1, CONTENT_ID_LENGTH)


def content_pitch(
    type_pitch: ColumnOrName = "type_pitch",
    resolution: ColumnOrName = "pitch_resolution",
) -> Column:
    """Return the originally entered sales pitch, falling back to the resolved pitch if null."""
    return F.coalesce(type_pitch, resolution)


def dataset_key(
    publisher_id: ColumnOrName = "revenue_pub_id",
    source_code: ColumnOrName = "source_code",
) -> Column:
    """Build the key that identifies an account's list in the schedule: ``<publisher>_<source>``.

    Strips the ``.0`` suffix that spreadsheets add to the publisher id. A null id becomes ``nan``.
    The key is null if the source is null.
    """
    publisher = F.substring_index(F.coalesce(publisher_id, F.lit("nan")), ".", 1)
    return F.concat(publisher, F.lit("_"), source_code)


def campaign_prefix(campaign_id: ColumnOrName = "campaign_id") -> Column:
    """Extract the text before the first dash, which by convention is the offer id."""
    return F.substring_index(campaign_id, "-", 1)


def id_to_text(identifier: ColumnOrName) -> Column:
    """Format a numeric id as an integer string."""
    return as_column(identifier).cast("long").cast("string")


def split_id_list(id_list: ColumnOrName) -> Column:
    """Split a manually entered list into tokens, treating periods as mistyped commas."""
    return F.split(id_list, "[,.]")


def numeric_token(token: Column) -> Column:
    """Cast a token of ASCII digits to long. Return null for other tokens or on overflow."""
    return F.when(token.rlike(r"\A[0-9]+\z"), token.try_cast("long"))


def parse_id_list(id_list: ColumnOrName, *, trim: bool = True) -> Column:
    """Parse a list of ids, keeping duplicates. With ``trim=False``, ``"3, 4"`` yields only 3."""
    ids = F.transform(
        split_id_list(id_list),
        lambda token: numeric_token(F.trim(token) if trim else token),
    )
    return F.array_compact(ids)


def digest(text: ColumnOrName) -> Column:
    """Hash text of any length with SHA-256 for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(text, 256))
