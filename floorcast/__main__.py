from floorcast.cli import main

main()
