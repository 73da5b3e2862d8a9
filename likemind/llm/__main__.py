"""``python -m likemind.llm JOB DATA_DIR [options]``"""

from likemind.cli import main
from likemind.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
