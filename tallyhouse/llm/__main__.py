from tallyhouse.catalogue import discover_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs(jobs))
