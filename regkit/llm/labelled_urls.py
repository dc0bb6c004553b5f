"""A small labelled table of web addresses to learn from.  All hosts are made up."""

# Gambling, pills, adult pages, trackers, link farms, cracked software and fraud.
BLOCKED = """
casino-royale.example.com/bonus
www.grand-casino.example.net/slots/12
casinobonus.example.org/en/join
live-casino-online.example.com/de/roulette
megacasino.example.net/jackpot
m.slots-of-gold.example.org/spin
jackpot-slots.example.com/en/231
free-spins-now.example.net/claim
poker-stars-bonus.example.com/fr/88
online-poker.example.org/tables
best-sports-bets.example.com/odds
livebetting.example.net/football/91
bet-and-win.example.org/en/today
www.betting-tips.example.com/es/340
free-bet-offers.example.net/signup
lotto-winner.example.com/prize
win-big-money.example.org/now
you-win-cash.example.net/claim/7
cheap-viagra.example.com/order
buy-pills-online.example.net/en/5
www.discount-pills.example.org/cart
pillstore.example.com/fr/weight-loss
cheap-meds-no-prescription.example.net/buy
online-pharmacy-cheap.example.org/de/12
diet-pills-fast.example.com/trial
cialis-cheap.example.org/es/44
adult-videos.example.com/watch/9
www.adultcams.example.net/live
free-adult-chat.example.org/en/rooms
adult-dating-tonight.example.com/join
adults-only.example.net/enter
www.adult-shop.example.org/en/toys
adult.example.com/pictures/17
xxx-movies.example.net/top
hot-xxx.example.org/fr/20
porn-tube.example.com/videos/311
freeporn.example.net/de/list
sexcams.example.org/online
hot-girls-live.example.com/cam/4
escort-nights.example.net/city
ads-server.example.com/banner/3
ad-tracker.example.net/pixel
www.adserve.example.org/click
tracking-pixel.example.com/t/991
user-tracking.example.net/collect
click-track.example.org/redirect/55
popup-ads.example.com/show
adsclick.example.net/en/7
banner-exchange.example.org/rotate
spam-links.example.com/page/71
www.link-farm.example.net/links
seo-spam.example.org/keywords
linkfarm-directory.example.com/en/902
buy-backlinks.example.net/order
content-farm.example.org/article/12
email-spam-tools.example.com/download
bulk-mailer.example.net/lists
spam-host.example.org/en/30
www.spamnetwork.example.com/join
click-farm.example.net/fr/work
free-followers.example.org/instant
buy-likes-cheap.example.com/now
warez-downloads.example.com/full
cracked-software.example.net/keygen
free-keygen.example.org/serial/8
torrent-cracks.example.com/en/19
free-movie-downloads.example.net/hd
get-rich-quick.example.com/method
easy-money-home.example.org/start
payday-loans-fast.example.net/apply
free-crypto-giveaway.example.com/send
double-your-bitcoin.example.org/invest
free-iphone-winner.example.net/claim
account-verify-login.example.com/secure
cheap-replica-watches.example.org/shop
fake-designer-bags.example.net/sale
free-gift-cards.example.com/generator
miracle-weight-loss.example.org/order
"""

# Papers, schools, authorities, shops, clubs, projects and private pages.
ALLOWED = """
www.daily-herald.example.com/news/2024/03
morningpost.example.org/politics/812
www.citynews.example.net/en/445
lokalavisen.example.com/sport/17
weather.example.org/forecast/oslo
blog.travelnotes.example.com/fr/133
www.northern-university.example.org/courses
library.example.net/catalogue/8812
physics-department.example.org/staff
school-district.example.com/calendar
www.museum-of-history.example.org/visit
national-archive.example.net/records/1901
statistics.example.org/tables/en/902
www.health-service.example.org/advice
hospital.example.com/contact
city-council.example.net/meetings/12
tax-office.example.org/forms/4.html
ministry.example.com/de/reports/77
parliament.example.org/debates/510
court-decisions.example.net/2019/88
docs.openlibrary-project.example.org/install
www.python-recipes.example.com/lists
wiki.example.org/en/mathematics
encyclopedia.example.com/de/berlin
m.dictionary.example.net/fr/maison
code-forum.example.org/questions/4411
linux-notes.example.com/kernel/6
data-journal.example.net/issue/12
www.chess-club.example.org/results
football-league.example.com/table
mountain-hikers.example.net/routes/31
sailing-school.example.org/en/prices
garden-blog.example.com/roses.html
www.family-recipes.example.net/bread/9
slow-cooking.example.org/es/sopas
bakery.example.com/opening-hours
book-shop.example.net/en/novels/201
www.furniture-store.example.com/tables/14
bicycle-repair.example.org/services
toy-maker.example.net/catalog
railway.example.com/timetable/5
airport.example.org/arrivals
www.harbour-ferries.example.net/de/fares
hotel-seaview.example.com/rooms
translation-office.example.org/fr/contact
architects.example.net/projects/63
law-firm.example.com/people
insurance.example.org/en/home
savings-bank.example.com/branches
energy-prices.example.net/today
orchestra.example.org/concerts/2023
film-festival.example.com/program
theatre.example.net/es/tickets
photo-archive.example.org/portraits/702
www.anders-hansen.example.com/about
marie-dupont.example.net/fr/blog/40
mueller.example.org/de/projekte
garcia.example.com/es/fotos
blog.thorne.example.net/en/612
rustanen.example.com/fr/27.html
tionsberg.example.org/de/481
www.therins.example.com/en/930
m.handel.example.net/es/66/
blog.whitestone.example.org/en/178
www.orrin.example.net/fr/745
erlanger.example.com/de/59/
nordstrand.example.org/en/384.html
shelton.example.net/en/207
www.brandt.example.org/es/518
leighton.example.com/en/96
weaver-guild.example.net/patterns
bird-watchers.example.org/sightings/52
astronomy.example.com/stars/orion
village-hall.example.net/bookings
fire-brigade.example.org/en/join
farmers-market.example.com/stalls/8
"""


def labelled_urls() -> list[tuple[str, float]]:
    """Each address with 1.0 if it is to be blocked, else 0.0."""
    return [(f"https://{line}", label) for table, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)) for line in table.split()]
