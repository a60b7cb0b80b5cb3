from storyatlas.llm.cli import main

main()
