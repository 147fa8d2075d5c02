from reelframe.cli import main

main()
