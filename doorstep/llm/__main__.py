"""Run a corpus job from the command line: ``python -m doorstep.llm JOB DATA_DIR [options]``."""

from doorstep.cli import main
from doorstep.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
