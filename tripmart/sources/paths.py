"""Whether two storage paths overlap, however each of them is written."""

from __future__ import annotations

import fnmatch
import os
import posixpath
import re
from collections.abc import Iterable

# Names of connectors that reach the same object store.
SAME_STORE = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasbs": "wasb"}


def _parse(path: str) -> tuple[str | None, str, list[str]]:
    """Store kind (None for the session's own), host or bucket without its port, and path steps."""
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", path, re.DOTALL)
    scheme, host, rest = found.groups() if found else (None, None, path)
    if scheme in (None, "file"):
        # Links are followed as far as the path names real folders.
        rest = os.path.realpath(os.path.abspath(rest))
    steps = [step for step in posixpath.normpath("/" + rest).split("/") if step]
    return scheme and SAME_STORE.get(scheme.lower(), scheme.lower()), re.sub(r":\d+$", "", host or "").lower(), steps


def _same_step(a: str, b: str) -> bool:
    """Whether two path steps can name the same folder; either may hold wildcards."""
    return a == b or any("{" in x or fnmatch.fnmatchcase(y, x) for x, y in ((a, b), (b, a)))


def paths_overlap(a: str, b: str) -> bool:
    """Whether one path can equal or lie inside the other.

    Different names of one object store count as the same, and ports are ignored. A path
    without a store may lie in any, since that depends on the cluster's settings.
    Wildcards overlap with whatever they can match.
    """
    (store, host, steps), (other_store, other_host, other_steps) = _parse(a), _parse(b)
    if store and other_store and (store != other_store or (host and other_host and host != other_host)):
        return False
    return all(map(_same_step, steps, other_steps))


def same_path(a: str, b: str) -> bool:
    """Whether two spellings name one path."""
    return paths_overlap(a, b) and _parse(a)[2] == _parse(b)[2]


def refuse_overlap(target: str, sources: Iterable[str], what: str = "lake folder") -> None:
    """Raise before anything is written when ``target`` overlaps any source path."""
    for source in sources:
        if paths_overlap(target, source):
            raise ValueError(f"{what} {target!r} overlaps source {source!r}")
