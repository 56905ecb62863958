"""CLI entry point for `python -m oddtape` and `spark-submit oddtape/__main__.py`."""

from oddtape.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
