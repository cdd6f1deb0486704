"""Fault injection that simulates a process crash during a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from leadfunnel.sources.folders import Folder

_INJECTED_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_while_writing(location: str, finished: bool = False) -> Iterator[None]:
    """Inject a failure after writing a dataset whose path contains `location`, and assert that the block raises it.

    Unless `finished` is set, the success marker is removed, leaving the files uncommitted.
    """
    original_save = Folder.save

    def save_and_fail(
        folder: Folder, name: str, writer: DataFrameWriter, **options: bool
    ) -> None:
        original_save(folder, name, writer, **options)
        if location in folder.path(name):
            if not finished:
                Path(folder.location(name).removeprefix("file:"), "_SUCCESS").unlink()
            raise RuntimeError(_INJECTED_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAULT_MESSAGE
    ):
        patch.setattr(Folder, "save", save_and_fail)
        yield
