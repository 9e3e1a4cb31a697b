"""A small labelled seed dataset for bootstrapping the URL filter until real labels exist. All sites are fictional."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

# Names and paths of gambling, adult, pharmacy, advertising, piracy and fraud sites.
_BLOCKED_SITES = """
royalcasino24/bonus lucky-casino-online/play casinoking/de/slots vegas-slots/free-spins megaslots777/jackpot
jackpot-city-win/games pokerstake/tables best-poker-rooms/bonus sportsbets/live betsandodds/football-tips
winbig-bets/en/odds roulette-winner/casino betting-king/odds grandcasino/roulette casino-palace/fr/jeux
slotsparadise/en/210 spins-and-slots/bonus
pokerjackpot/join onlinepoker-club/es/salas livebetting/tennis topbets24/de/wetten
adultfilms/videos hot-adult-cams/live xxxtube/watch freeporn-hd/videos sexcams24/girls escort-girls/es/madrid
pornstars-xxx/gallery adultdating/sex vip-escorts/booking adultvideo-hub/en/top xxxcams/chat
porntube-free/new hotgirls-sex/photos adult-escorts/de/berlin
cheapviagra/order no-rx-pills/cialis dietpills-direct/buy pharma-discount/viagra buy-steroids/cheap
bluepills24/fr/order generic-cialis/pharma viagra-no-rx/shop cheap-steroids/es/tienda discount-pills/en/88
adserver3/click clicktracker/pixel popup-ads/serve ads.bannerclick/impression track.affiliatenet/redirect
pixeltracking/collect cpm-adsnetwork/banner trackmyclicks/go bannerads/en/728
affiliate-tracker/id/5531 adserve-popup/show
warez-depot/keygen torrentbay/movies crack-serials/download free-keygen/crack fullmovies-torrent/warez
torrent-search/top serials-warez/de/neu
fast-payday-loans/apply cash-prize-winner/claim getrich-crypto/double claim-your-prize/gift-card
instant-cash-loan/payday buy-followers-cheap/order replica-watches-cheap/sale secure-login-verify/account
backlink-farm/buy verify-account-now/login cheap-backlinks/followers
free-gift-prize/survey crypto-cash-fast/start luxury-replica/bags paydayloan-now/en/form
"""
# Names and paths of news, reference, education, public, hobby, business and personal sites, including hard negatives.
_ALLOWED_SITES = """
morningherald/world city-gazette/local/4471 tagesbote/de/politik lejournal-du-nord/fr/culture diariodelsur/es/economia
techreview/articles weather-today/forecast sportsdesk/football radio-meridian/podcasts financeweekly/markets
open-encyclopedia/wiki/Otter worddictionary/define historyarchive/1914 mapatlas/europe poetry-library/authors
state-university/admissions mathlessons/algebra learn-spanish/es/verbs physicsnotes/optics kids-school/homework
adult-education-centre/courses codeacademy-notes/python research-papers/abs/2203 chemistrylab/safety
town-council/minutes health-service/vaccines national-museum/visit tax-office/forms railtimes/en/routes
public-library/catalogue redcross-branch/donate birdwatchers/sightings statistics-bureau/census
gardenjournal/roses homebaking/bread chessclub/openings hikingtrails/alps guitar-tabs/folk knitting-circle/patterns
photo-tips/lenses boardgamers/reviews track-and-field/results filmcritic/classics astronomy-night/planets
woodworking/joints recipes-of-italy/pasta winter-sports/skiing winegrowers/harvest alphabet-books/children
mueller-tischlerei/kontakt bakery-sunrise/menu hotel-seaview/rooms bikerepair/prices dairyfarm-hollis/about
lawoffice-grant/team dental-practice/hours bookshop-corner/new free-software/download roadside-help/contact
docs.kernelworks/api forum.motorbikes/thread/812 support.printwell/drivers jobs.northbank/graduates
annakowalska/cv tomsblog/2021/05 familie-weber/fotos jlmartin/notes okonkwo/projects yukitanaka/en/portfolio
velora/about brindlewick/en/index quenta/de/start ostrava-info/fr/guide halvorsen/contact merridale/history
nordlicht/de/2040 aurelio/es/inicio thornbury/news zephyra/en/news kestrel/en/305 lumiere/fr/accueil
blog.hartwell/en/7315.html m.pellucid/de/918 blog.sandoval/es/6402 m.ferrante/fr/57 northeastern-theatre/en/season
weatherstation/de/3318.html brotherhood-choir/en/1290 thistledown/fr/8846.html inheritance-law/es/764
riverside-clinic/appointments onlinegrammar/verbs topography-maps/order livemusic-hall/tickets videoediting/tutorials
family-photos/gallery grand-library/search rowing-club/join gamedesign/notes savings-bank/account/login
gift-workshop/shop train-booking/start puzzle-corner/play cinema-odeon/movies kingsbridge/parish datatables/show
oakhurst/en/64 valmont/fr/2207 eichenhof/de/neu solmar/es/tienda larkspur/form ninebanks/chat tessaly/top
imbrium/en/981 caldera-labs/survey wrenfield/new dunmore/id/3306 polaris-hub/go amberley/watch
"""


def build_seed_urls(spark: SparkSession) -> DataFrame:
    """Return the seed sites as `url` and `blocked`, spread evenly over reserved example domains and common prefixes."""
    lines = [
        f"https://{prefix}" + f"{site} {blocked}".replace("/", f".example.{tld}/", 1)
        for blocked, sites in ((True, _BLOCKED_SITES), (False, _ALLOWED_SITES))
        for site, prefix, tld in zip(
            sites.split(), cycle(("", "www.")), cycle(("com", "net", "org"))
        )
    ]
    # Build the rows from a single literal to avoid running Python on the executors.
    lines_df = spark.range(1, numPartitions=1).select(
        explode(split(lit("\n".join(lines)), "\n")).alias("line")
    )
    return lines_df.selectExpr(
        "split_part(line, ' ', 1) AS url",
        "boolean(split_part(line, ' ', 2)) AS blocked",
    )
