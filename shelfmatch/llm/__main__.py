from shelfmatch.llm.cli import main

main()
