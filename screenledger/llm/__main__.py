"""CLI entry point for `python -m screenledger.llm`, with one subcommand per corpus plan."""

from screenledger.cli import main
from screenledger.llm import plans
from screenledger.plans.registry import discover_plans

if __name__ == "__main__":
    main(plans=discover_plans(plans), program="screenledger.llm")
