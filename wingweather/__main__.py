from wingweather.cli import main

main()
