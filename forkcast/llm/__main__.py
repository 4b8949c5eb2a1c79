from forkcast.llm.cli import main

main()
