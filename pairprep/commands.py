"""Register job functions as CLI subcommands."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairprep.session import build_session
from pairprep.sources.layouts import InputError

Options = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]


def option(*names: str, **kwargs: object) -> Options:
    return lambda parser: parser.add_argument(*names, **kwargs)


class CommandRegistry:
    """A CLI that derives subcommand names and help text from the registered functions."""

    def __init__(self, program: str, description: str):
        self._parser = ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="JOB")

    def job(self, path_args: str, *options: Options) -> Callable[[Job], Job]:
        """Register a subcommand with its required ``--<path>`` arguments and extra options."""

        def register(job: Job) -> Job:
            name = job.__name__.replace("_", "-")
            subparser = self._commands.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for path_arg in path_args.split():
                subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
            for add_options in options:
                add_options(subparser)
            return job

        return register

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run the job named in ``argv``, then show its DataFrame or await its streaming query."""
        args = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        try:
            result = args.job(SparkSession.getActiveSession() or build_session(), args)
        except InputError as error:
            raise SystemExit(str(error)) from error
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            result.show(50, truncate=False)
