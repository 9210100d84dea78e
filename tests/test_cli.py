"""Tests for the command-line interface."""

import pytest

from priceloom.cli import main
from priceloom.queries.catalog import QUERIES


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)
