"""Document names, relative paths, collection ids and journal keys.

A full document name is ``projects/<p>/databases/<db>/documents/<relative path>``.
The relative path is the identity of a document across databases: it is the
text after the *first* ``/documents/`` (a later segment that happens to be
called ``documents`` stays part of the path). It alternates collection id and
document id, so the root collection is its first segment and the document's
own collection id is its second-last segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENTS_SEGMENT = "/documents/"
# Name marker of the journal's bookkeeping documents (the high-water marks
# written by an earlier migration into the database itself).
JOURNAL_MARKER = "_SyncJournal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_documents_segment(name: Column | str) -> Column:
    """True when the name holds the ``/documents/`` segment (case-sensitive)."""
    return F.instr(_col(name), DOCUMENTS_SEGMENT) > 0


def is_journal_document(name: Column | str, marker: str = JOURNAL_MARKER) -> Column:
    """Substring test for journal bookkeeping documents, anywhere in the name."""
    return F.instr(_col(name), marker) > 0


def relative_path(name: Column | str) -> Column:
    """Text after the first ``/documents/``; null when the segment is absent."""
    n = _col(name)
    pos = F.instr(n, DOCUMENTS_SEGMENT)
    return F.when(pos > 0, n.substr(pos + F.lit(len(DOCUMENTS_SEGMENT)), F.length(n)))


def root_collection(path: Column | str) -> Column:
    """First segment of a relative path."""
    return F.substring_index(_col(path), "/", 1)


def collection_id(path: Column | str) -> Column:
    """Second-last segment of a relative path (the document's own collection)."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def full_name(root: str, path: Column | str) -> Column:
    """Name of a relative path under a database root ending in ``/documents/``."""
    return F.concat(F.lit(root), _col(path))


def journal_key(name: Column | str) -> Column:
    """Journal key of a full source name.

    Unpadded URL-safe base64 of SHA-256 over the UTF-8 bytes of the name:
    43 characters of ``A-Z a-z 0-9 - _``. Fixed width and uniformly spread, so
    it also works as a partitioning key.
    """
    return F.translate(F.base64(F.unhex(F.sha2(_col(name), 256))), "+/=", "-_")


def database_root(project: str, database: str) -> str:
    """``projects/<project>/databases/<database>/documents/``."""
    return f"projects/{project}/databases/{database}/documents/"
