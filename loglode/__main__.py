from loglode.cli import main

main()
