"""A small labelled table to learn from: invented pages whose main blocks are marked.

Blocks under an element with the attribute `data-main` belong to the article. All pages are
made up for training and stand for common layouts, with and without semantic elements.
"""

PAGES = [
    """<html><head><title>Harbour</title></head><body><header><div>Coast News</div></header><nav><ul><li><a href="/">Home</a></li><li><a href="/s">Sport</a></li></ul></nav>
    <article data-main><h1>New harbour wall opens</h1><p>The wall took four years to build and keeps the lower town dry in winter storms.</p><p>It cost less than planned.</p><p>Boats return in <a href="/may">May</a>.</p></article>
    <aside><h3>Most read</h3><p>Ferry times change after the summer holidays end this year.</p></aside><footer>Coast News 2021, all rights reserved by the publisher and its partners.</footer></body></html>""",
    """<body><div class="cookie-notice">We use cookies to improve this site and to measure how it is used by visitors.<button>Accept</button></div><div id="menu"><a href="/a">Recipes</a> <a href="/b">Tips</a></div>
    <div class="text"><div data-main><h1>Bean soup</h1><p>Soak the beans overnight, then cook them slowly with onions, carrots and a bay leaf for two hours.</p><p>Salt at the end.</p><ul><li>two cups of beans</li><li>one onion</li></ul></div></div>
    <div class="comments"><h3>Comments</h3><p>I made this on Sunday and my whole family asked for more of it, thank you very much.</p><p>Too salty.</p></div><div class="footer">Contact and imprint</div></body>""",
    """<body><div class="ad">Buy two pairs of shoes and get the third for free this weekend only.</div><main data-main><h2>Minutes of the meeting</h2><p>The council met at seven.</p><p>All members agreed to repair the bridge before winter and to ask the county for half of the money.</p><table><tr><td>In favour</td><td>9</td></tr></table></main>
    <form><label>Your e-mail</label><p>Get our weekly letter with all the news of the town, free of charge and without adverts.</p></form><footer><a href="/i">Imprint</a></footer></body>""",
    """<body><div><a href="/1">One</a> <a href="/2">Two</a> <a href="/3">Three</a></div><div data-main><p>Glaciers move because ice under pressure deforms and slides over wet rock, a few metres in a year or many in a day.</p><p>Where the ground is steep the ice breaks into deep cracks that close again further down the valley.</p><p>Snow feeds them.</p><p>In warm years they lose more ice at the tongue than falls as snow on the upper part of the mountain.</p></div>
    <div><a href="/4">Older posts</a></div><div>Made with care</div></body>""",
    """<body><header><h1>The Daily Kite</h1><p>Independent reports on wind, weather and everything that flies since the year 1990.</p></header><article data-main><header><h1>Kite record</h1></header><p>Yes.</p><p>A kite stayed up for nine days.</p><blockquote>We hardly slept, but the wind never let us down and neither did the line.</blockquote></article>
    <section id="comments"><article><p>What a wonderful story, I wish I had been there to see it with my own eyes.</p></article></section><div class="sidebar"><p>Our shop sells lines, reels and spare parts for kites of every size you can think of.</p></div></body>""",
    """<body><nav><p>You are here: start, travel, north. Use the menu to find more places in this part of the guide.</p></nav><article><div data-main><h1>By train to the north</h1><p>Take the night train.</p><p><a href="/map">See the map of the line</a></p><p>Breakfast is served from six, and the best views are on the left side after the long tunnel.</p></div><div class="newsletter">Subscribe to our newsletter and never miss a train again in your life.</div><p data-main>Bring a book.</p></article><footer>Questions? Write to the editors of the guide, who answer within a week.</footer></body>""",
    """<body><div role="banner">Free delivery on every order above twenty until the end of the month.</div><div class="post" data-main><h1>Sharpening a plane</h1><p>Hold the iron at thirty degrees and draw it over the stone in long even strokes until a burr forms.</p><p>Turn it over once.</p></div>
    <div class="related"><h4>Related</h4><a href="/x">Choosing a saw for your first workshop at home</a></div><div class="share"><a href="/t">Share</a></div></body>""",
    """<body><nav><a href="/">Start</a></nav><article data-main><h1>Tides</h1><p>The moon pulls the sea towards it, and the coast turns through the bulge twice in a day.</p><p>That is all.</p></article></body>""",
    """<body><article data-main><p>Closed today.</p></article></body>""",
    """<body><article data-main><h1><a href="/p/7">Frost</a></h1><p>Cover the young trees tonight.</p></article><footer>Garden club, founded in the year of the great frost by nine neighbours.</footer></body>""",
    """<body><article data-main><p>Read <a href="/all">all parts of this long story here</a></p><p><a href="/next">Next part of the story</a></p></article></body>""",
    """<body><div><a href="/n">News</a></div><div><a href="/w">Weather today</a></div><div><a href="/j">Jobs</a></div><div data-main><h2>Road closed</h2><p>The coast road is closed from Monday while workers secure the cliff above the second tunnel.</p><p>Buses go round by the hill.</p></div><div><a href="/top">Back to top</a></div><div><a href="/all">All news of this week</a></div></body>""",
    """<body><div><a href="/">Index</a></div><div><a href="/b">Birds of the marsh</a></div><div data-main><p>Herons stand still for an hour and then strike faster than the eye can follow.</p><p>They nest early.</p></div><div><a href="/f">Fish</a></div><div><a href="/g">Frogs and newts</a></div></body>""",
    """<body><div class="content has-sidebar no-comments"><article data-main><h1>Bees in winter</h1><p>The bees form a ball around their queen and take turns at keeping its outside warm.</p><p>They do not sleep.</p></article><div class="sidebar"><article><p>Ten flowers that every bee in your garden will be glad to find in spring.</p></article></div></div></body>""",
    """<body><div class="layout sidebar-right"><main data-main><h1>Night buses</h1><p>From Friday the last bus leaves the station at two and stops at every corner on its way.</p><p>Tickets cost the same.</p></main><div class="related-posts"><p>Why the tram line to the harbour will not be ready before the end of next year.</p></div></div></body>""",
    """<body><div class="page with-banner hidden md:block"><div class="banner">Order before noon and your parcel leaves our house on the very same day.</div><div data-main><h1>Mending a net</h1><p>Cut the torn meshes back to whole knots and start again from the upper left corner.</p><p>Pull each knot tight.</p></div></div></body>""",
]
