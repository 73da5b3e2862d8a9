"""Entry point for ``python -m likemind JOB ...`` and ``spark-submit``."""

from likemind.cli import main

if __name__ == "__main__":
    main()
