"""Files that tasks write to the shared folder and that workers map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _place(folder: str, name: str) -> tuple[fs.FileSystem | None, str]:
    """The file's path, and its file system unless the machine can open it as its own."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if "://" not in folder:
        return None, f"{folder}/{name}"
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/{name}"


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under a name; a repeated task replaces the file with an equal one."""
    system, path = _place(folder, name)
    part = f"{path}.{uuid.uuid4().hex}"
    if system is None:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        array.tofile(part)
        os.replace(part, path)
    else:
        system.create_dir(os.path.dirname(path), recursive=True)
        with system.open_output_stream(part) as out:
            out.write(array.tobytes())
        system.move(part, path)


def map_array(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """The array as a read-only memory map; from a remote store it first goes to an unnamed local file."""
    system, path = _place(folder, name)
    if system is None:
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as local:
        with system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                local.write(block)
        local.flush()
        return np.memmap(local, dtype, "r") if local.tell() else np.zeros(0, dtype)
