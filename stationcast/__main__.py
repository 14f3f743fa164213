"""Entry point for ``python -m stationcast`` and ``spark-submit``."""

from stationcast.cli import main

if __name__ == "__main__":
    main()
