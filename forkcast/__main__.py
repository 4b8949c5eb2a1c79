from forkcast.cli import main

main()
