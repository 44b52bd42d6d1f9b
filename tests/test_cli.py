"""Tests for the CLI, run in-process within the test session."""

import pytest

from channelmill import cli
from channelmill.sources.table import Table


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "query unknown --data x",
        "migrate --lake x",
        "publish-reports --warehouse x --output y --numbers 11",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2
