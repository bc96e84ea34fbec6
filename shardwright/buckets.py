"""Paginated object store listing, since Arrow returns an entire directory listing at once.

Uses each service's native client library, if it is installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import cache
from importlib import import_module
from typing import NamedTuple

PAGE_SIZE = 1000


class StoredObject(NamedTuple):
    """Object metadata. ``name`` is the full key; ``modified_micros`` is Unix epoch microseconds."""

    name: str
    size_bytes: int
    modified_micros: int | None = None


# Takes a bucket, a prefix and a start-after key. Yields pages of the objects that match the prefix
# and sort after that key, in bytewise order. A page may be empty; a failed request must raise.
PageLister = Callable[[str, str, str], Iterable[Sequence[StoredObject]]]


def list_gcs_pages(
    bucket: str, prefix: str, after: str
) -> Iterator[list[StoredObject]]:
    """Yield pages of GCS objects. Implements :data:`PageLister` for ``gs://``."""
    blobs = _cloud_storage_client().list_blobs(
        bucket,
        prefix=prefix,
        start_offset=after,
        page_size=PAGE_SIZE,
        fields="items(name,size,updated),nextPageToken",
    )
    for page in blobs.pages:
        yield [
            _to_stored_object(blob.name, blob.size, blob.updated)
            for blob in page
            if blob.name != after
        ]


def list_s3_pages(bucket: str, prefix: str, after: str) -> Iterator[list[StoredObject]]:
    """Yield pages of S3 objects. Implements :data:`PageLister` for ``s3://``."""
    paginator = _s3_client().get_paginator("list_objects_v2")
    request = {"Bucket": bucket, "Prefix": prefix, "StartAfter": after}
    for page in paginator.paginate(**request, PaginationConfig={"PageSize": PAGE_SIZE}):
        items = page.get("Contents", [])
        yield [
            _to_stored_object(item["Key"], item["Size"], item["LastModified"])
            for item in items
        ]


_CLOUD_STORAGE = "google.cloud.storage"
_S3 = "boto3"
_PAGE_LISTERS = {
    "gs": (_CLOUD_STORAGE, list_gcs_pages),
    "gcs": (_CLOUD_STORAGE, list_gcs_pages),
    "s3": (_S3, list_s3_pages),
    "s3a": (_S3, list_s3_pages),
}


def get_page_lister(scheme: str) -> PageLister | None:
    """Return the page lister for a URI scheme, or None if unsupported or its library is missing."""
    if scheme not in _PAGE_LISTERS:
        return None
    module_name, page_lister = _PAGE_LISTERS[scheme]
    try:
        import_module(module_name)
    except ImportError:
        return None
    return page_lister


@cache
def _cloud_storage_client():
    return import_module(_CLOUD_STORAGE).Client()


@cache
def _s3_client():
    return import_module(_S3).client("s3")


def _to_stored_object(name: str, size: int, modified_at: datetime) -> StoredObject:
    return StoredObject(name, size, round(modified_at.timestamp() * 1_000_000))
