"""Binary files that tasks write to and read from the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Write ``name`` in ``folder``. It appears there only when it is complete, so a task that
    is lost half-way leaves no broken file and its second attempt replaces nothing in use."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as file:
        yield file
    system.move(unfinished, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    system, path = FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
