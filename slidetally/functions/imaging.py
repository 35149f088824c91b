"""Column expressions that derive image metadata from the file name, path and assay type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

# Catalog values: the assay type that the renderer treats as a stained slide, the file extensions
# that it reads without conversion, and the URI schemes of the storage providers it supports.
HE_ASSAY = "H&E"
OME_TIFF_SUFFIXES = (".ome.tif", ".ome.tiff")
PROVIDERS = ("s3", "gs")

_STORAGE_URI = f"({'|'.join(PROVIDERS)})://([^/]*)"


def is_he(assay_type: Column) -> Column:
    """Check whether the assay type is exactly ``H&E`` (hematoxylin and eosin stain)."""
    return assay_type == HE_ASSAY


def is_ome_tiff(filename: Column) -> Column:
    """Check whether a file name has an OME-TIFF extension. Case-sensitive; false for null."""
    tif_suffix, tiff_suffix = OME_TIFF_SUFFIXES
    return filename.isNotNull() & (
        filename.endswith(tif_suffix) | filename.endswith(tiff_suffix)
    )


def needs_conversion(filename: Column) -> Column:
    """Check whether the renderer must convert the file first. Never null."""
    return ~is_ome_tiff(filename)


def cloud_provider(image: Column) -> Column:
    """Extract the first provider scheme followed by ``://`` anywhere in the path, or null."""
    return nullif(regexp_extract(image, _STORAGE_URI, 1), lit(""))


def storage_bucket(image: Column) -> Column:
    """Extract the bucket name between the provider's ``://`` and the next slash."""
    return regexp_extract(image, _STORAGE_URI, 2)


def file_suffix(filename: Column) -> Column:
    """Return the final extension of the last path segment in lowercase, or an empty string."""
    extension = substring_index(filename, ".", -1)
    return when(
        filename.contains(".") & ~extension.contains("/"), lower(extension)
    ).otherwise("")


def record_label(file_id: Column, assay_type: Column, center: Column) -> Column:
    """Format a human-readable label for a file, such as ``syn7: CODEX from Center Ilex``."""
    return format_string("%s: %s from %s", file_id, assay_type, center)


def folded_spelling(text: Column) -> Column:
    """Normalize to lowercase letters and digits, so that ``H & E`` and ``h&e`` compare equal."""
    return lower(regexp_replace(text, r"[^\p{L}\p{Nd}]", ""))


def cleaned_id(synid: Column) -> Column:
    """Trim and lowercase an id, and strip any trailing version number such as ``.2``."""
    return regexp_replace(lower(trim(synid)), r"\.[0-9]+\z", "")
