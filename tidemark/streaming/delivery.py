"""At-most-once delivery for irreversible output that must never be duplicated."""

from __future__ import annotations

import logging
from collections.abc import Callable

from tidemark.storage import OwnedPath, SharedPath

logger = logging.getLogger(__name__)


class AtMostOnceLedger:
    """Records a claim marker for each batch before any of its output is emitted.

    A batch that Spark retries after a crash is skipped because its marker exists. Output that the
    first attempt had not yet emitted is lost; ``interrupted`` lists the affected batches.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._last_finished: tuple[OwnedPath, ...] = ()

    def deliver(self, batch_id: int, emit: Callable[[], None]) -> None:
        finished_marker = self.folder / f"finished-{batch_id}"
        if claim_marker := (self.folder / f"claimed-{batch_id}").create_marker():
            # Spark has committed the previous batch and will not retry it, so drop its markers.
            for marker in self._last_finished:
                marker.remove()
            emit()
            self._last_finished = claim_marker, finished_marker.create_marker()
        elif not finished_marker.exists():
            logger.warning(
                "batch %d was interrupted and is not emitted again", batch_id
            )

    def interrupted(self) -> list[int]:
        """Return the IDs of the batches that were claimed but not finished."""
        finished_ids = set(self.folder.numbers("finished-"))
        return [
            batch_id
            for batch_id in self.folder.numbers("claimed-")
            if batch_id not in finished_ids
        ]
