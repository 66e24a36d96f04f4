from pairprep.cli import main

main()
