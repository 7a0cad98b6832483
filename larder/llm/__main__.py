"""Entry point for ``python -m larder.llm``."""

from larder.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
