"""Fault injection: simulate a job crash between a write and its commit."""

from contextlib import AbstractContextManager
from unittest import mock

from cropledger.sources.filesystem import HadoopFolder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(path_part: str) -> AbstractContextManager:
    """Crash a job after it writes data, just before it adds a commit record whose path contains ``path_part``."""
    add_record = HadoopFolder.add_record

    def add_record_or_crash(folder: HadoopFolder, name: str, record: dict) -> None:
        if path_part in f"{folder.path}/{name}":
            raise SimulatedCrash(name)
        add_record(folder, name, record)

    return mock.patch.object(HadoopFolder, "add_record", add_record_or_crash)
