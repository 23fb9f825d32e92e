"""Entry point for ``python -m duskline`` and ``spark-submit``."""

from duskline.cli import main

if __name__ == "__main__":
    main()
