from pairprep.llm.cli import commands

commands.run()
