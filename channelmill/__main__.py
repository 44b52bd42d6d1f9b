"""CLI entry point for ``python -m channelmill``."""

from channelmill.cli import main

main()
