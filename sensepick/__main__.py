from sensepick.cli import main

main()
