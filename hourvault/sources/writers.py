"""One writer at a time for a lake, wherever its jobs run.

Writers take turns by numbered files in the lake's ``_writers`` folder. A turn begins by creating
the file with the next number, which only one job can do, and ends with a file that says so. While
it lasts, the holder keeps changing a third file. Others watch that file; if it stays the same for
``PATIENCE_SECONDS``, they take the holder for dead and the next number begins a new turn. No clocks
are compared.

A holder that was only slow finds the greater number before its next write and stops with
:class:`LostTurn`. Every sink asks for this with :func:`confirm_turn`.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hourvault.sources import files

RENEW_SECONDS = 10.0
PATIENCE_SECONDS = 60.0
POLL_SECONDS = 0.5

# Turns held by jobs of this process, by thread: a job's steps share its turn.
_held = threading.local()


class LostTurn(RuntimeError):
    """Another writer has taken this one for dead and gone on; nothing more may be written."""


@dataclass(frozen=True)
class Turn:
    """``after_stop``: the writer before did not end its turn, so its last step may be half done."""

    folder: str
    number: int
    after_stop: bool

    def path(self, state: str = "") -> str:
        return f"{self.folder}/{self.number:012d}{state}"


def _turns(held_by_thread: threading.local) -> dict[str, Turn]:
    return held_by_thread.__dict__.setdefault("turns", {})


def _latest(spark: SparkSession, folder: str) -> tuple[int, set[str]]:
    """The greatest number, 0 if there is none, and the states noted for it."""
    names = [name.partition(".") for name in files.names_in(spark, folder) if name[:1].isdigit()]
    number = max((int(number) for number, _, _ in names), default=0)
    return number, {state for found, _, state in names if int(found) == number}


def _take_turn(spark: SparkSession, folder: str) -> Turn:
    watched, since = None, 0.0
    while True:
        number, states = _latest(spark, folder)
        free = not number or states & {"done", "stopped"}
        if not free:
            seen = number, files.read_text(spark, f"{folder}/{number:012d}.alive")
            if seen != watched:
                watched, since = seen, time.monotonic()
            free = time.monotonic() - since > PATIENCE_SECONDS
        turn = Turn(folder, number + 1, after_stop=bool(number) and "done" not in states)
        if free and files.create_file(spark, turn.path()):
            return turn
        if not free:
            time.sleep(POLL_SECONDS)


def _keep_alive(spark: SparkSession, turn: Turn, ended: threading.Event) -> None:
    while not ended.wait(RENEW_SECONDS):
        files.write_text(spark, turn.path(".alive"), uuid.uuid4().hex)


@contextmanager
def writing(spark: SparkSession, lake: str) -> Iterator[Turn]:
    """Hold the lake's turn to write; wait for it if another job has it.

    Steps of a job that ask again share its turn.
    """
    folder = f"{lake.rstrip('/')}/_writers"
    turns = _turns(_held)
    if folder in turns:
        yield turns[folder]
        return
    turn, ended = _take_turn(spark, folder), threading.Event()
    renewal = threading.Thread(target=_keep_alive, args=(spark, turn, ended), daemon=True)
    renewal.start()
    turns[folder] = turn
    state = ".stopped"
    try:
        yield turn
        state = ".done"
    finally:
        del turns[folder]
        ended.set()
        renewal.join()
        files.create_file(spark, turn.path(state))


def confirm_turn(spark: SparkSession, lake: str) -> None:
    """Stop a job whose turn another writer has taken over. Does nothing for a job without one."""
    turn = _turns(_held).get(f"{lake.rstrip('/')}/_writers")
    if turn and (latest := _latest(spark, turn.folder)[0]) != turn.number:
        raise LostTurn(f"writer {turn.number} of {lake} was taken for dead; writer {latest} has gone on")


def last_finished(spark: SparkSession, lake: str) -> int:
    """The number of the last writer whose turn is over; 0 if there was none."""
    number, states = _latest(spark, f"{lake.rstrip('/')}/_writers")
    return number if states & {"done", "stopped"} else max(0, number - 1)
