"""Atomic file commits using versioned manifests.

Data is staged in a new folder and becomes visible only when a manifest references it. Readers
use the latest manifest, so they never see a partial write. This module never deletes anything:
`superseded` lists the paths that an operator can clean up.
"""

import json
import uuid
from bisect import bisect_left

from sitetally.sinks.folders import Folder


class Versions:
    """The manifest log of a table or report. Versions are contiguous from 0; manifests must not be deleted.

    Each manifest lists its data folders in `folders`, along with any metadata added by the writer.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._log = folder / "_versions"

    def latest(self) -> dict | None:
        count = self._count()
        return self.read(count - 1) if count else None

    def publish(self, manifest: dict, previous: dict | None) -> None:
        """Commit `manifest` as the version after `previous`. Fails if a concurrent writer committed first."""
        version = previous["version"] + 1 if previous else 0
        self._log.write_text(
            _manifest_file_name(version),
            json.dumps({**manifest, "version": version}, ensure_ascii=False),
        )

    def superseded(self) -> list[str]:
        """Return the paths referenced only by earlier versions. In-progress writes are never included."""
        folders_by_version = [
            set(self.read(version)["folders"]) for version in range(self._count())
        ]
        return [
            (self._folder / name).path
            for name in sorted(
                set().union(*folders_by_version).difference(*folders_by_version[-1:])
            )
        ]

    def read(self, version: int) -> dict:
        return json.loads(self._log.read_text(_manifest_file_name(version)))

    def _count(self) -> int:
        """Count manifests by binary search, because a stream writes too many to list on every batch."""

        def is_missing(version: int) -> bool:
            return not (self._log / _manifest_file_name(version)).exists()

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return low + bisect_left(range(low, high), True, key=is_missing)


def generate_data_folder_name() -> str:
    """Generate a unique folder name for a write attempt."""
    return f"data-{uuid.uuid4().hex}"


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
