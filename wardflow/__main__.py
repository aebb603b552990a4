"""Entry point for running a job with `python -m wardflow` or `spark-submit wardflow/__main__.py`."""

from wardflow.cli import main

if __name__ == "__main__":
    main()
